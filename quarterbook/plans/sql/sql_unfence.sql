-- Every logged text, trimmed and without its code fence.
WITH trimmed AS (
    SELECT DISTINCT query_id, regexp_replace(sql_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS text
    FROM sql_requests
),
opened AS (
    SELECT query_id, trim(text, '`') AS inside,
           CASE WHEN NOT starts_with(text, '```') THEN text
                WHEN inside ILIKE 'sql%' THEN inside[strpos(inside, chr(10)) + 1:]
                ELSE inside END AS bare
    FROM trimmed
)
SELECT query_id, regexp_replace(bare, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS unfenced FROM opened
