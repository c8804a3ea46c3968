-- Every facts document with whether it can be read, and how many taxonomies it holds.
SELECT document_id, cik, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       coalesce(json_type(parsed) = 'OBJECT', false) AS readable,
       coalesce(len(json_keys(parsed, '/facts')), 0)::INT AS taxonomies
FROM (SELECT *, if(json_valid(body), body, NULL) AS parsed FROM facts_documents)
