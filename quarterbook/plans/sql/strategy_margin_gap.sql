-- The pooled operating margins of both strategies.
WITH sides AS (
    SELECT quarter_start, strategy, count(*) AS members, sum(operating_income) / sum(revenue) AS margin
    FROM ${_labelled_rows}
    WHERE abs(operating_margin) <= 1
    GROUP BY ALL
)
SELECT quarter_start, a.members AS cost_leaders, b.members AS differentiators, a.margin AS cost_leader_margin,
       b.margin AS differentiator_margin, a.margin - b.margin AS margin_gap
FROM sides a JOIN sides b USING (quarter_start)
WHERE a.strategy = 'cost leadership' AND b.strategy = 'differentiation'
