-- Nulls in the raw fields that the build relies on.
SELECT 'raw_facts.' || name || ' not_null' AS check_name, value AS failing, if(value = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['val', 'end_date', 'filed'])) FROM raw_facts) ON COLUMNS(*))
