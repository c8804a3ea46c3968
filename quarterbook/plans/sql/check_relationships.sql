-- Company-quarters of unregistered companies.
SELECT 'int_quarterly_metrics.company_id relationships' AS check_name, count(*) AS failing,
       if(failing = 0, 'PASS', 'FAIL') AS status
FROM ${quarterly_amounts} ANTI JOIN companies USING (company_id)
