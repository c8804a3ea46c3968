-- The three margins of every company-quarter.
SELECT company_id, quarter_start, gross_margin, operating_margin, net_margin FROM ${quarterly_metrics}
