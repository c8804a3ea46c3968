-- Every company's last dated fact row.
SELECT DISTINCT ON (company_id) * FROM ${profitability_mart} WHERE quarter_start IS NOT NULL ORDER BY quarter_start DESC
