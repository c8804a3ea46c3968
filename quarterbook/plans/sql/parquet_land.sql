-- The sizes of the two landed sources.
SELECT 'raw_facts' AS source_name, count(*) AS row_count FROM ${ingest_filings}
UNION ALL
SELECT 'raw_series', count(*) FROM ${ingest_macro_series}
