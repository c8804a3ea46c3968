-- The quarterly metrics of registered companies.
SELECT company_id || strftime(quarter_start, '-%Y-%m-%d') AS profitability_id,
       companies.* EXCLUDE (cik), figures.* EXCLUDE (company_id)
FROM companies
JOIN ${quarterly_metrics} figures USING (company_id)
