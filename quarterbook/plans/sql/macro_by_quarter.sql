-- The fact table's quarters.
SELECT quarter_start, year, min(year) OVER () AS first_year, max(year) OVER () AS last_year, count(*) AS company_count,
       cpi, retail_sales, consumer_sentiment, unemployment, fed_funds
FROM ${profitability_mart}
WHERE quarter_start IS NOT NULL
GROUP BY quarter_start, year, cpi, retail_sales, consumer_sentiment, unemployment, fed_funds
