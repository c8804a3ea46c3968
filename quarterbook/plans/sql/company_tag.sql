-- The current document of every registered company.
SELECT cik, fetched_at, document_id, company_id, company_name FROM ${current_filings} JOIN companies USING (cik)
