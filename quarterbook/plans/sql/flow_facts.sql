-- Resolved standalone quarters of the flow metrics.
SELECT * FROM ${mart_sources} WHERE period_type = 'quarter'
