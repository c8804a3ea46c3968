-- The sizes of the two raw sources.
SELECT 'raw_facts' AS source_name, count(*) AS row_count, count(DISTINCT company_id) AS key_count FROM raw_facts
UNION ALL
SELECT 'raw_series', count(*), count(DISTINCT series_id) FROM raw_series
