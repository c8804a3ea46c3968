-- The registry, unchanged.
SELECT * FROM companies
