-- The calendar quarter of every distinct period end.
SELECT period_end, quarter_start, count(*) AS row_count FROM ${stage_facts} GROUP BY ALL
