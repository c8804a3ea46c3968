-- Ranks and medians within each strategy and quarter.
SELECT company_id, quarter_start, strategy, operating_margin,
       rank() OVER (peers ORDER BY operating_margin DESC) AS margin_rank, count(*) OVER peers AS peer_count,
       median(operating_margin) OVER peers AS peer_median
FROM ${_labelled_rows}
WHERE abs(operating_margin) <= 1
WINDOW peers AS (PARTITION BY strategy, quarter_start)
