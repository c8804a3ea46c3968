-- Totals by strategy and year at four levels.
SELECT ['strategy_year', 'strategy', 'year', 'total'][grouping(strategy, year) + 1] AS level_name, strategy, year,
       count(DISTINCT company_id) AS company_count, count(*) AS row_count, sum(revenue) AS revenue,
       sum(operating_income) FILTER (abs(operating_margin) <= 1) / sum(revenue) FILTER (abs(operating_margin) <= 1)
           AS operating_margin
FROM ${profitability_mart}
WHERE year IS NOT NULL AND revenue > 0
GROUP BY CUBE (strategy, year)
HAVING count(*) > 0
