-- Every observation of every readable series document.
SELECT document_id, series_id, entry ->> 'date' AS obs_date, entry ->> 'value' AS obs_value
FROM (
    SELECT document_id, series_id, unnest((if(json_valid(body), body, NULL) -> '/observations')::JSON[]) AS entry
    FROM series_documents
)
