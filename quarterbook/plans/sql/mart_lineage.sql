-- The sources of every fact row.
SELECT company_id, quarter_start, count(*) AS source_facts, count(*) FILTER (concept_priority > 0) AS fallback_tags,
       count(DISTINCT filed) AS filing_days, min(filed) AS first_filed, max(filed) AS last_filed,
       CASE WHEN list_contains(list(metric), 'gross_profit') THEN 'reported'
            WHEN list_has_all(list(metric), ['revenue', 'cost_of_revenue']) THEN 'derived'
            ELSE 'missing' END AS gross_profit_origin
FROM ${mart_sources} SEMI JOIN companies USING (company_id)
GROUP BY ALL
