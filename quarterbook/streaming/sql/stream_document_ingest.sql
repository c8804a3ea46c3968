-- What batch ingestion gives, with the document that each row comes from.
SELECT document_id, facts.* FROM ${ingest_filings} facts JOIN ${current_filings} USING (cik)
