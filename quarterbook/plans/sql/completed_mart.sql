-- The fact table, had every derived fourth quarter been filed as a fact of its own.
WITH filled AS (SELECT * FROM ${fourth_quarter_flows} WHERE reported_value IS NULL),
completed_facts AS (
    SELECT * FROM raw_facts
    UNION ALL BY NAME
    SELECT company_id, metric, 0 AS concept_priority, derived_value AS val,
           quarter_start::VARCHAR AS start_date, (quarter_start + 85)::VARCHAR AS end_date
    FROM filled
)
SELECT mart.*, coalesce(metrics, 0)::INT AS derived_metrics
FROM (WITH raw_facts AS (FROM completed_facts) FROM ${profitability_mart}) mart
LEFT JOIN (SELECT company_id, quarter_start, count(*) AS metrics FROM filled GROUP BY ALL)
    USING (company_id, quarter_start)
