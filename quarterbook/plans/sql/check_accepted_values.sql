-- Registered strategies that are neither of the known ones.
SELECT 'companies.strategy accepted_values' AS check_name,
       count(nullif(nullif(strategy, 'cost leadership'), 'differentiation')) AS failing,
       if(failing = 0, 'PASS', 'FAIL') AS status
FROM companies
