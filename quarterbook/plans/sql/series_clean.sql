-- Reported observations with strict dates and numbers.
SELECT series_id,
       if(regexp_full_match(obs_date, '\d{4}-\d\d-\d\d') AND obs_date >= '0001', try_cast(obs_date AS DATE), NULL)
           AS obs_date,
       if(regexp_full_match(obs_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
          try_cast(trim(obs_value) AS DOUBLE), NULL) AS value
FROM raw_series
WHERE obs_value <> '.'
