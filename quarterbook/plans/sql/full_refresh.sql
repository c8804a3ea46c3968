-- The fact table over what ingestion takes from the documents.
WITH raw_facts AS ${ingest_filings}, raw_series AS ${ingest_macro_series}
SELECT * FROM ${profitability_mart}
