-- Both sides' margins, for the quarters in which either has one.
WITH known AS (FROM ${_comparison_rows} WHERE margin IS NOT NULL)
SELECT comparison_id, quarter_start, a.margin AS margin_a, b.margin AS margin_b
FROM (FROM known WHERE side = 'a') a
FULL JOIN (FROM known WHERE side = 'b') b USING (comparison_id, quarter_start)
