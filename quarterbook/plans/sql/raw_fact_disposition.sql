-- Every raw fact, counted under the first step that loses it.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, quarter_start, metric, period_type) AS place
    FROM ${stage_facts}
)
SELECT metric, period_type, disposition, count(*) AS row_count
FROM (
    SELECT metric, period_type,
           CASE WHEN (metric, period_type) NOT IN (SELECT (metric, period_type) FROM ${mart_sources})
                    THEN 'unused_period'
                WHEN place > 1 THEN 'superseded'
                WHEN company_id NOT IN (SELECT company_id FROM companies) THEN 'unregistered'
                ELSE 'published' END AS disposition
    FROM placed
    UNION ALL
    SELECT metric, NULL, 'incomplete' FROM raw_facts WHERE val IS NULL OR end_date IS NULL
)
GROUP BY ALL
