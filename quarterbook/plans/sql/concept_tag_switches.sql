-- Published amounts whose concept is not that of the one before.
SELECT company_id, metric, quarter_start, lag(quarter_start) OVER series AS previous_quarter,
       concept, lag(concept) OVER series AS previous_concept, value, lag(value) OVER series AS previous_value
FROM ${mart_sources}
WHERE quarter_start IS NOT NULL
WINDOW series AS (PARTITION BY company_id, metric ORDER BY quarter_start)
QUALIFY concept <> previous_concept
