-- Every entry of every readable facts document.
WITH taxonomies AS (
    SELECT document_id, cik, unnest(map_entries((parsed -> '/facts')::MAP(VARCHAR, JSON))) AS node
    FROM (SELECT *, if(json_valid(body), body, NULL) AS parsed FROM facts_documents)
),
concepts AS (
    SELECT * EXCLUDE (node), node.key AS taxonomy, unnest(map_entries(node.value::MAP(VARCHAR, JSON))) AS tag
    FROM taxonomies
),
units AS (
    SELECT * EXCLUDE (tag), tag.key AS concept,
           unnest(map_entries((tag.value -> '/units')::MAP(VARCHAR, JSON[]))) AS listing
    FROM concepts
),
entries AS (
    SELECT * EXCLUDE (listing), listing.key AS unit,
           (generate_subscripts(listing.value, 1) - 1)::INT AS entry_no, unnest(listing.value) AS entry
    FROM units
)
SELECT * EXCLUDE (entry), entry ->> 'start' AS start_date, entry ->> 'end' AS end_date,
       (entry ->> 'val')::DOUBLE AS val, (entry ->> 'fy')::INT AS fy, entry ->> 'fp' AS fp,
       entry ->> 'form' AS form, entry ->> 'filed' AS filed, entry ->> 'frame' AS frame
FROM entries
