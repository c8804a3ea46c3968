-- The type of every distinct period length.
SELECT period_days, period_type, count(*) AS row_count FROM ${stage_facts} GROUP BY ALL
