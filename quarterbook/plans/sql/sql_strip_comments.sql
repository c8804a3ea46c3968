-- Every logged text without fence and comments.
SELECT query_id, uncommented FROM ${sql_clean_text}
