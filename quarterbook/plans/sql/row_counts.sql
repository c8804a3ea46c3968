-- Raw facts per company.
SELECT company_id, count(*) AS row_count FROM raw_facts GROUP BY ALL
