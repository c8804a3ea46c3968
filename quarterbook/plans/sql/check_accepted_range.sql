-- Implausible margins of all three kinds, registered or not.
SELECT 'int_quarterly_metrics.' || name || ' accepted_range' AS check_name, value AS failing,
       if(value = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT (SELECT count(nullif(abs(COLUMNS('_margin')) > 1, false)) FROM ${quarterly_metrics}) ON COLUMNS(*))
