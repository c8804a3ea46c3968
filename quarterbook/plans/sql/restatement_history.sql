-- Filing days on which a figure's value differs from that of its previous filing day.
WITH daily AS (
    SELECT company_id, concept, period_start, period_end, filed, max(value) AS value
    FROM ${stage_facts}
    WHERE period_end IS NOT NULL AND filed IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (value), lag(filed) OVER figure AS previous_filed, value, lag(value) OVER figure AS previous_value,
       (value - previous_value) / nullif(abs(previous_value), 0) AS change_ratio
FROM daily
WINDOW figure AS (PARTITION BY company_id, concept, period_start, period_end ORDER BY filed)
QUALIFY value <> previous_value
