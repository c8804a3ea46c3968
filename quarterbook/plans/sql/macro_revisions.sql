-- Dates whose largest number differs between successive readable fetches.
WITH pairs AS (
    SELECT document_id, series_id,
           lag(document_id) OVER (PARTITION BY series_id ORDER BY fetched_at, document_id) AS previous_id
    FROM ${series_json_scan}
    WHERE readable
    QUALIFY previous_id IS NOT NULL
),
numbers AS (
    WITH raw_series AS (SELECT document_id AS series_id, obs_date, obs_value FROM ${series_flatten})
    SELECT series_id AS holder, obs_date, max(value) AS value
    FROM ${series_clean}
    WHERE obs_date IS NOT NULL
    GROUP BY ALL
)
SELECT document_id, series_id, obs_date, older.value AS previous_value, newer.value,
       CASE WHEN older.value IS NULL THEN 'added' WHEN newer.value IS NULL THEN 'withdrawn' ELSE 'revised' END
           AS change_type
FROM (FROM pairs JOIN numbers ON holder = document_id) newer
FULL JOIN (FROM pairs JOIN numbers ON holder = previous_id) older USING (document_id, series_id, obs_date)
WHERE newer.value IS DISTINCT FROM older.value
