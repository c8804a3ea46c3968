-- One summary line per comparison.
WITH years AS ${year_domain},
coverage AS (
    SELECT comparison_id, count(*) FILTER (side = 'a') AS a, count(*) FILTER (side = 'b') AS b,
           max(quarter_start) FILTER (side = 'a') AS latest_a, max(quarter_start) FILTER (side = 'b') AS latest_b
    FROM ${_comparison_rows}
    GROUP BY ALL
)
SELECT comparison_id, coalesce(year_from, (SELECT min(year) FROM years)) AS first_year,
       coalesce(year_to, (SELECT max(year) FROM years)) AS last_year,
       coalesce(a, 0) AS rows_a, coalesce(b, 0) AS rows_b, latest_a, latest_b, coalesce(gaps, 0) AS gap_quarters,
       quarter_start AS widest_quarter, margin_gap AS widest_margin_gap
FROM comparisons
LEFT JOIN coverage USING (comparison_id)
LEFT JOIN (SELECT comparison_id, count(*) AS gaps FROM ${margin_gap} GROUP BY ALL) USING (comparison_id)
LEFT JOIN ${widest_gap} USING (comparison_id)
