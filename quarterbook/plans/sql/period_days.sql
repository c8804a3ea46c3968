-- The distinct reporting periods with their length.
SELECT period_start, period_end, period_days, count(*) AS row_count FROM ${stage_facts} GROUP BY ALL
