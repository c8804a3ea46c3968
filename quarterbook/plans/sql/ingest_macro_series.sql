-- The observations from 2013 on in every registered series' current document.
SELECT series_id, series_label, obs_date, obs_value
FROM ${observation_start_filter}
JOIN series_registry USING (series_id)
WHERE document_id IN (
    SELECT arg_max(document_id, (fetched_at, document_id)) FROM ${series_json_scan} WHERE readable GROUP BY series_id
)
