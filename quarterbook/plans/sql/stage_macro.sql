-- The headline series side by side.
SELECT quarter_start, means['CPIAUCSL'] AS cpi, means['RSXFS'] AS retail_sales,
       means['UMCSENT'] AS consumer_sentiment, means['UNRATE'] AS unemployment, means['FEDFUNDS'] AS fed_funds
FROM (
    SELECT quarter_start, map_from_entries(list((series_id, value))) AS means
    FROM ${series_quarterly_resample}
    GROUP BY ALL
)
