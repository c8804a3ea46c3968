-- Delivered values that outrank a different published one. The delivery id passes through staging as fy.
WITH delivered AS (
    WITH raw_facts AS (SELECT * REPLACE (delivery_id AS fy) FROM fact_deliveries)
    FROM ${stage_facts}
)
SELECT DISTINCT fy AS delivery_id, company_id, quarter_start, metric,
       delivered.value AS new_value, published.value AS published_value
FROM delivered
JOIN ${mart_sources} published USING (company_id, quarter_start, metric, period_type)
WHERE delivered.value <> published.value
  AND (delivered.concept_priority < published.concept_priority
       OR delivered.concept_priority = published.concept_priority
          AND delivered.filed > coalesce(published.filed, '-infinity'::DATE))
