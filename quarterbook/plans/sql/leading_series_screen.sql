-- Every series at the lead where it correlates best with the gap between the strategies.
WITH leads AS (
    SELECT series_id, date_diff('quarter', series.quarter_start, gaps.quarter_start)::INT AS lead_quarters,
           count(*) AS pairs, corr(margin_gap, value) AS correlation
    FROM ${strategy_margin_gap} gaps
    JOIN ${series_quarterly_resample} series
        ON series.quarter_start BETWEEN gaps.quarter_start - INTERVAL 1 YEAR AND gaps.quarter_start
    WHERE value IS NOT NULL
    GROUP BY ALL
    HAVING pairs >= 8 AND min(value) < max(value) AND min(margin_gap) < max(margin_gap)
)
SELECT *, row_number() OVER (ORDER BY round(abs(correlation), 12) DESC, series_id) AS series_rank
FROM (SELECT DISTINCT ON (series_id) * FROM leads ORDER BY round(abs(correlation), 12) DESC, lead_quarters)
