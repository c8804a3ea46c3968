-- Revenue and its growth over four rows.
SELECT company_id, quarter_start, revenue, revenue_yoy FROM ${quarterly_metrics}
