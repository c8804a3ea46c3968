-- Every unfenced text, and the same without comments.
SELECT *, regexp_replace(regexp_replace(unfenced, '--[^\n]*|/\*.*?\*/', ' ', 'gs'),
                         '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS uncommented
FROM ${sql_unfence}
