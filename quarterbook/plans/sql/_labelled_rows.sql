-- The dated fact rows of companies with a known strategy.
SELECT * FROM ${profitability_mart}
WHERE quarter_start IS NOT NULL AND strategy IN ('cost leadership', 'differentiation')
