-- Correlations of operating margin with earlier macro values.
SELECT company_id, macro_name, date_diff('quarter', economy.quarter_start, mart.quarter_start)::INT AS lag_quarters,
       count(*) AS pairs,
       if(min(level) < max(level) AND min(operating_margin) < max(operating_margin),
          corr(operating_margin, level), NULL) AS correlation
FROM ${profitability_mart} mart
JOIN (UNPIVOT ${stage_macro} ON COLUMNS(* EXCLUDE (quarter_start)) INTO NAME macro_name VALUE level) economy
    ON economy.quarter_start BETWEEN mart.quarter_start - INTERVAL 1 YEAR AND mart.quarter_start
WHERE abs(operating_margin) <= 1
GROUP BY ALL
HAVING pairs >= 8
