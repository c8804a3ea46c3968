-- Every company's operating margin over time.
SELECT company_id, company_name, quarter_start, operating_margin
FROM ${profitability_mart}
WHERE quarter_start IS NOT NULL
