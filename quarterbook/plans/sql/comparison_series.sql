-- The visible rows of both companies.
SELECT DISTINCT comparison_id, company_id, company_name, quarter_start, margin, revenue / 1e9 AS revenue_b
FROM ${_comparison_rows}
