-- Every series document with whether it can be read, and how many observations it holds.
SELECT document_id, series_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       coalesce(json_type(parsed) = 'OBJECT', false) AS readable,
       coalesce(json_array_length(parsed, '/observations'), 0)::INT AS observations
FROM (SELECT *, if(json_valid(body), body, NULL) AS parsed FROM series_documents)
