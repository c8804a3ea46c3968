-- The year and quarter number of every company-quarter.
SELECT company_id, quarter_start, year, quarter FROM ${quarterly_metrics}
