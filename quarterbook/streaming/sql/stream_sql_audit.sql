-- Distinct requests per UTC hour and verdict.
SELECT date_trunc('hour', make_timestamp(epoch_us(asked_at))) AS hour_start, reason, ok,
       count(DISTINCT query_id) AS requests
FROM sql_requests JOIN ${sql_audit} USING (query_id)
GROUP BY ALL
