-- The fact table over the refetched series and the stored rows of all others.
WITH updated AS (
    SELECT * FROM raw_series
    WHERE series_id NOT IN (
        SELECT series_id FROM ${series_json_scan} JOIN series_registry USING (series_id) WHERE readable
    )
    UNION ALL
    SELECT * FROM ${ingest_macro_series}
)
SELECT * FROM (WITH raw_series AS (FROM updated) FROM ${profitability_mart})
