-- The earliest of each comparison's largest gaps.
SELECT DISTINCT ON (comparison_id) comparison_id, quarter_start,
       year(quarter_start) || ' Q' || quarter(quarter_start) AS quarter_label, margin_gap
FROM ${margin_gap}
ORDER BY abs(margin_gap) DESC, quarter_start
