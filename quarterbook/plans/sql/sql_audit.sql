-- The verdict on every logged text.
WITH texts AS (SELECT query_id, unfenced, uncommented AS code FROM ${sql_clean_text})
SELECT query_id, reason = 'ok' AS ok, reason FROM ${_verdicts}
