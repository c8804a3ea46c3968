-- Delivered rows per UTC day and metric.
WITH parsed AS (
    SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS landed_date, [start_date, end_date, filed] AS texts,
           [if(regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001', try_cast(text AS DATE), NULL)
            FOR text IN texts] AS dates
    FROM fact_deliveries
)
SELECT landed_date, metric, count(*) AS row_count,
       count(*) FILTER (val IS NULL OR end_date IS NULL) AS incomplete_rows,
       count(*) FILTER (list_count(dates) < list_count(texts)) AS bad_date_rows,
       count(*) FILTER (landed_date - dates[3] > 1) AS late_rows,
       max(landed_date - dates[3])::INT AS max_delay_days
FROM parsed
GROUP BY ALL
