-- Texts whose verdict turns once quoted spans are taken out along with the comments.
WITH careful AS (
    WITH texts AS (
        SELECT *, regexp_replace(regexp_replace(unfenced, '--[^\n]*|/\*.*?\*/|''[^'']*''?|"[^"]*"?', ' ', 'gs'),
                                 '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS code
        FROM ${sql_unfence}
    )
    SELECT query_id, reason AS strict_reason FROM ${_verdicts}
)
SELECT query_id, if(ok, 'wrongly_accepted', 'wrongly_rejected') AS finding, reason, strict_reason
FROM ${sql_audit} JOIN careful USING (query_id)
WHERE ok <> (strict_reason = 'ok')
