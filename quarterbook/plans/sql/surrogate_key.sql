-- The key of every fact row.
SELECT company_id, quarter_start, profitability_id FROM ${profitability_mart}
