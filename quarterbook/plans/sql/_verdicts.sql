-- The guard's reason for each row of a table texts (query_id, unfenced, code).
SELECT query_id,
       CASE WHEN coalesce(unfenced, '') = '' THEN 'Empty query.'
            WHEN contains(code[:-2], ';') THEN 'Multiple statements are not allowed.'
            WHEN NOT regexp_matches(code, '^(select|with)', 'i') THEN 'Query must start with SELECT or WITH.'
            WHEN hits <> [] THEN 'Forbidden keyword(s): ' || array_to_string(list_sort(hits), ', ') || '.'
            ELSE 'ok' END AS reason
FROM (
    SELECT *, list_intersect(
        [lower(word) FOR word IN regexp_split_to_array(code, '[^A-Za-z_]+')],
        ['alter', 'attach', 'call', 'copy', 'create', 'delete', 'detach', 'drop', 'export', 'grant', 'import',
         'insert', 'install', 'load', 'merge', 'pragma', 'replace', 'revoke', 'set', 'truncate', 'update', 'vacuum']
    ) AS hits
    FROM texts
)
