-- The quarterly means of what batch ingestion gives.
WITH raw_series AS ${ingest_macro_series}
SELECT * FROM ${series_quarterly_resample}
