-- Bag differences between the entries of successive readable fetches.
WITH pairs AS (
    SELECT document_id, lag(document_id) OVER (PARTITION BY cik ORDER BY fetched_at, document_id)
               AS previous_document_id, cik
    FROM ${facts_json_scan}
    WHERE readable
    QUALIFY previous_document_id IS NOT NULL
),
entries AS (SELECT * EXCLUDE (entry_no) FROM ${facts_flatten}),
earlier AS (
    SELECT entries.* REPLACE (pairs.document_id AS document_id)
    FROM pairs JOIN entries ON entries.document_id = previous_document_id
)
SELECT *,
       (SELECT count(*) FROM (FROM entries EXCEPT ALL FROM earlier) WHERE document_id = pairs.document_id) AS added,
       (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM entries) WHERE document_id = pairs.document_id) AS withdrawn,
       (SELECT count(*) FROM (FROM entries INTERSECT ALL FROM earlier) WHERE document_id = pairs.document_id) AS kept
FROM pairs
