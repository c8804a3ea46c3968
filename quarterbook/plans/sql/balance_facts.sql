-- Resolved balances.
SELECT * FROM ${mart_sources} WHERE period_type = 'instant'
