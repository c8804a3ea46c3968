-- Surplus and missing identifiers in the company registry.
SELECT 'companies.' || name || ' unique' AS check_name, value AS failing, if(value = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT (SELECT count(*) - count(DISTINCT COLUMNS(['company_id', 'cik', 'ticker'])) FROM companies) ON COLUMNS(*))
