-- Distinct delivered facts with their first landing and their number of copies.
SELECT * EXCLUDE (delivery_id, landed_at),
       make_timestamp(epoch_us(min(landed_at))) AS first_landed_at, count(*) AS copies
FROM fact_deliveries
GROUP BY ALL
