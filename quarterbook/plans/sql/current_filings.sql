-- The newest readable document of every filer.
SELECT DISTINCT ON (cik) cik, fetched_at, document_id
FROM ${facts_json_scan}
WHERE readable
ORDER BY fetched_at DESC, document_id DESC
