-- The violations of each check on the two marts.
WITH dimension AS (
    SELECT count(*) - count(company_id) AS "company_id not_null",
           count(*) - count(DISTINCT company_id) AS "company_id unique",
           count(nullif(nullif(strategy, 'cost leadership'), 'differentiation')) AS "strategy accepted_values"
    FROM companies
),
facts AS (
    SELECT count(*) - count(profitability_id) AS "profitability_id not_null",
           count(*) - count(DISTINCT profitability_id) AS "profitability_id unique",
           count(*) - count(company_id) AS "company_id not_null",
           count(*) - count(companies.cik) AS "company_id relationships",
           count(*) - count(quarter_start) AS "quarter_start not_null",
           count(*) FILTER (abs(gross_margin) > 1) AS "gross_margin accepted_range",
           count(*) FILTER (abs(operating_margin) > 1) AS "operating_margin accepted_range"
    FROM ${profitability_mart} LEFT JOIN companies USING (company_id)
)
SELECT *, if(failing = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'dim_company.' || name AS check_name, value AS failing FROM (UNPIVOT dimension ON COLUMNS(*))
    UNION ALL
    SELECT 'fct_profitability.' || name, value FROM (UNPIVOT facts ON COLUMNS(*))
)
