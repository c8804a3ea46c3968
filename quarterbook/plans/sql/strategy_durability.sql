-- The median steadiness of each strategy against the other's.
WITH sides AS (
    SELECT strategy, margin_name, count(*) AS company_count, avg(mean_margin) AS mean_margin,
           median(stddev_margin) AS median_stddev
    FROM ${margin_steadiness}
    WHERE quarters >= 8 AND strategy IN ('cost leadership', 'differentiation')
    GROUP BY ALL
)
SELECT own.*, 100 * (rival.median_stddev - own.median_stddev) AS steadier_by_points
FROM sides own
LEFT JOIN sides rival ON rival.margin_name = own.margin_name AND rival.strategy <> own.strategy
