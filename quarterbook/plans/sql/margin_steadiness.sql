-- Statistics of every company's plausible margins.
SELECT company_id, margin_name, strategy, count(*) AS quarters, avg(margin) AS mean_margin,
       stddev_samp(margin) AS stddev_margin, min(margin) AS min_margin, max(margin) AS max_margin
FROM ${profitability_mart} UNPIVOT (margin FOR margin_name IN (gross_margin, operating_margin, net_margin))
WHERE quarter_start IS NOT NULL AND abs(margin) <= 1
GROUP BY ALL
