-- The quarterly flows resolved anew for every year end, then each company's latest quarter with revenue.
WITH facts AS (FROM ${stage_facts} WHERE filed IS NOT NULL),
known AS (
    SELECT DISTINCT ON (as_of, company_id, quarter_start, metric) as_of, company_id, quarter_start, metric, value
    FROM (SELECT DISTINCT make_date(year(filed), 12, 31) AS as_of FROM facts)
    JOIN facts ON filed <= as_of
    WHERE period_type = 'quarter' AND company_id IN (SELECT company_id FROM companies)
    ORDER BY concept_priority, filed DESC, period_end DESC, value DESC
),
quarters AS (
    SELECT as_of, company_id, quarter_start, map_from_entries(list((metric, value))) AS amounts FROM known GROUP BY ALL
)
SELECT DISTINCT ON (as_of, company_id) as_of, company_id, quarter_start, revenue,
       ifnull(amounts['gross_profit'], revenue - amounts['cost_of_revenue']) / sales AS gross_margin,
       amounts['operating_income'] / sales AS operating_margin, amounts['net_income'] / sales AS net_margin
FROM (SELECT *, amounts['revenue'] AS revenue, if(revenue > 0, revenue, NULL) AS sales FROM quarters)
WHERE revenue IS NOT NULL
ORDER BY quarter_start DESC
