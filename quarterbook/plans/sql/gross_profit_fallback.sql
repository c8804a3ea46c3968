-- Gross profit, reported or derived.
SELECT company_id, quarter_start, revenue, cost_of_revenue, gross_profit FROM ${quarterly_metrics}
