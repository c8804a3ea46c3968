-- Rows per company before and after its current document replaces them.
WITH refetched AS (
    SELECT company_id, count(metric) AS new_rows
    FROM ${company_tag} LEFT JOIN ${ingest_filings} USING (company_id)
    GROUP BY ALL
)
SELECT company_id,
       CASE WHEN new_rows IS NULL THEN 'kept' WHEN row_count IS NULL THEN 'added' ELSE 'replaced' END AS outcome,
       coalesce(row_count, 0) AS rows_before, coalesce(new_rows, row_count) AS rows_after
FROM ${row_counts} FULL JOIN refetched USING (company_id)
