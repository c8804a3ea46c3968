-- The quarterly metrics of unregistered companies, summed up.
SELECT company_id, count(*) AS lost_rows, min(quarter_start) AS first_quarter, max(quarter_start) AS last_quarter,
       sum(revenue) AS lost_revenue
FROM ${quarterly_metrics} ANTI JOIN companies USING (company_id)
GROUP BY ALL
