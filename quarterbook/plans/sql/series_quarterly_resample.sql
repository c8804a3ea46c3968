-- The mean of every series in every calendar quarter.
SELECT series_id, date_trunc('quarter', obs_date)::DATE AS quarter_start,
       if(min(value) = max(value), min(value), avg(value)) AS value, count(value) AS observations
FROM ${series_clean}
GROUP BY ALL
