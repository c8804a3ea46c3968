-- Moves between quintiles over one year.
WITH placed AS (SELECT *, (1 + 5 * (margin_rank - 1) // peer_count)::INT AS quintile FROM ${peer_margin_rank})
SELECT strategy, earlier.quintile AS from_quintile, later.quintile AS to_quintile, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY strategy, earlier.quintile) AS share
FROM placed earlier JOIN placed later USING (company_id, strategy)
WHERE later.quarter_start = earlier.quarter_start + INTERVAL 1 YEAR
GROUP BY strategy, earlier.quintile, later.quintile
