-- Headline observations averaged between the first and last day of every revenue quarter.
WITH seen AS MATERIALIZED (
    FROM ${series_clean} WHERE list_contains(['CPIAUCSL', 'RSXFS', 'UMCSENT', 'UNRATE', 'FEDFUNDS'], series_id)
)
SELECT company_id, quarter_start, period_start, period_end,
       avg(if(series_id = 'CPIAUCSL', seen.value, NULL)) AS cpi,
       avg(if(series_id = 'RSXFS', seen.value, NULL)) AS retail_sales,
       avg(if(series_id = 'UMCSENT', seen.value, NULL)) AS consumer_sentiment,
       avg(if(series_id = 'UNRATE', seen.value, NULL)) AS unemployment,
       avg(if(series_id = 'FEDFUNDS', seen.value, NULL)) AS fed_funds
FROM (FROM ${resolve_facts} WHERE metric = 'revenue' AND period_type = 'quarter')
LEFT JOIN seen ON obs_date BETWEEN period_start AND period_end
GROUP BY ALL
