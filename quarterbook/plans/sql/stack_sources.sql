-- Loaded and delivered facts together.
SELECT * FROM raw_facts
UNION ALL BY NAME
SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at) FROM fact_deliveries
