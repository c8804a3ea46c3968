-- The fetched observations with a real date from 2013 on.
SELECT *
FROM ${series_flatten}
WHERE regexp_full_match(obs_date, '\d{4}-\d\d-\d\d') AND try_cast(obs_date AS DATE) >= DATE '2013-01-01'
