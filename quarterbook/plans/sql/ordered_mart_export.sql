-- The fact table, numbered by company and quarter.
SELECT row_number() OVER (ORDER BY company_id, quarter_start NULLS LAST) AS row_no, company_id, company_name,
       quarter_start, year || ' Q' || quarter AS quarter_label, revenue / 1e9 AS revenue_b,
       gross_margin, operating_margin, net_margin
FROM ${profitability_mart}
