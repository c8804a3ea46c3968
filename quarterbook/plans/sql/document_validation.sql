-- The first reason, if any, why ingestion takes no row from a document.
WITH fetched AS (
    SELECT 'facts' AS source_name, document_id, cik AS source_key, fetched_at, readable,
           cik IN (SELECT cik FROM companies) AS registered,
           document_id IN (SELECT document_id FROM ${concept_tag}) AS has_rows
    FROM ${facts_json_scan}
    UNION ALL
    SELECT 'series', document_id, series_id, fetched_at, readable,
           series_id IN (SELECT series_id FROM series_registry),
           document_id IN (SELECT document_id FROM ${observation_start_filter})
    FROM ${series_json_scan}
)
SELECT source_name, document_id, source_key,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN NOT registered THEN 'unregistered'
            WHEN lead(document_id) OVER fetches IS NOT NULL THEN 'superseded'
            WHEN NOT has_rows THEN 'empty'
            ELSE 'used' END AS status
FROM fetched
WINDOW fetches AS (PARTITION BY source_name, source_key, readable ORDER BY fetched_at, document_id)
