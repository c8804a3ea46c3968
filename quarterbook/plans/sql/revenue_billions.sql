-- Every fact row's revenue in billions.
SELECT company_id, quarter_start, revenue / 1e9 AS revenue_b FROM ${profitability_mart}
