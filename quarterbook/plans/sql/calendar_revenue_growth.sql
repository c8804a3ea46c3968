-- Growth over the row exactly one year earlier.
WITH mart AS (
    SELECT *, (quarter_start - INTERVAL 1 YEAR)::DATE AS year_before,
           lag(quarter_start, 4) OVER (PARTITION BY company_id ORDER BY quarter_start NULLS LAST) AS counted
    FROM ${profitability_mart}
)
SELECT now.company_id, now.quarter_start, now.revenue_yoy, now.revenue / nullif(base.revenue, 0) - 1 AS calendar_yoy,
       now.revenue / nullif(now.cpi, 0) / nullif(base.revenue / nullif(base.cpi, 0), 0) - 1 AS real_yoy,
       coalesce(now.counted <> now.year_before, false) AS base_shifted
FROM mart now
LEFT JOIN mart base ON base.company_id = now.company_id AND base.quarter_start = now.year_before
WHERE now.quarter_start IS NOT NULL AND now.revenue IS NOT NULL
