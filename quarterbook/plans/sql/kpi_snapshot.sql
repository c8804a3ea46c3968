-- Every company's latest KPIs.
SELECT company_id, company_name, strategy, quarter_start, revenue / 1e9 AS revenue_b, gross_margin, operating_margin,
       has_prior, if(has_prior, revenue_yoy, NULL) AS revenue_yoy
FROM ${latest_per_company} JOIN ${prior_year_match} USING (company_id, quarter_start)
