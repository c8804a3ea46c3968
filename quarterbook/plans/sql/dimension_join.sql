-- The quarters of registered companies with their attributes.
SELECT company_id, company_name, ticker, strategy, quarter_start FROM ${profitability_mart}
