-- The calendar quarters between two successive quarters with revenue.
WITH mart AS ${profitability_mart},
covered AS (
    SELECT company_id, quarter_start AS until,
           lag(quarter_start) OVER (PARTITION BY company_id ORDER BY quarter_start) AS since
    FROM mart
    WHERE quarter_start IS NOT NULL AND revenue IS NOT NULL
),
uncovered AS (
    SELECT company_id, since, unnest(range(since + INTERVAL 3 MONTH, until, INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM covered
)
SELECT company_id, min(quarter_start) AS first_missing, max(quarter_start) AS last_missing,
       count(*)::INT AS missing_quarters, (count(*) - count(profitability_id))::INT AS absent_rows
FROM uncovered LEFT JOIN mart USING (company_id, quarter_start)
GROUP BY company_id, since
