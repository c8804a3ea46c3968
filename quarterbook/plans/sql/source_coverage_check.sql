-- Raw rows per company and series, against the registries.
SELECT source_name, source_key, sum(is_row)::BIGINT AS row_count,
       CASE WHEN max(is_row) = 0 THEN 'missing' WHEN min(is_row) = 1 THEN 'unregistered' ELSE 'covered' END AS status
FROM (
    SELECT 'raw_facts' AS source_name, company_id AS source_key, 1 AS is_row FROM raw_facts
    UNION ALL SELECT 'raw_facts', company_id, 0 FROM companies
    UNION ALL SELECT 'raw_series', series_id, 1 FROM raw_series
    UNION ALL SELECT 'raw_series', series_id, 0 FROM series_registry
)
GROUP BY ALL
