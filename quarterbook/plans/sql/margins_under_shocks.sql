-- Each company's mean gross margin in shock and in calm quarters, averaged per strategy.
WITH economy AS (FROM ${stage_macro} WHERE cpi IS NOT NULL AND retail_sales IS NOT NULL),
rated AS (
    SELECT now.quarter_start, now.retail_sales < earlier.retail_sales AS demand,
           now.cpi > 1.04 * earlier.cpi AS inflation, NOT (demand OR inflation) AS calm
    FROM economy now JOIN economy earlier ON now.quarter_start = earlier.quarter_start + INTERVAL 1 YEAR
),
means AS (
    SELECT company_id, strategy, mood, avg(gross_margin) AS margin
    FROM ${_labelled_rows}
    JOIN (FROM rated UNPIVOT (applies FOR mood IN (demand, inflation, calm))) USING (quarter_start)
    WHERE applies AND abs(gross_margin) <= 1
    GROUP BY ALL
)
SELECT strategy, shaken.mood AS shock, count(*) AS company_count, avg(quiet.margin) AS calm_margin,
       avg(shaken.margin) AS shock_margin, avg(shaken.margin) - avg(quiet.margin) AS margin_shift
FROM means quiet JOIN means shaken USING (company_id, strategy)
WHERE quiet.mood = 'calm' AND shaken.mood <> 'calm'
GROUP BY ALL
