-- The fetched observations of registered series, with their label.
SELECT series_id, document_id, obs_date, obs_value, series_label
FROM ${series_flatten}
JOIN series_registry USING (series_id)
