-- Whether each dated fact row has one a year before it.
WITH mart AS (FROM ${profitability_mart} WHERE quarter_start IS NOT NULL)
SELECT company_id, quarter_start,
       (company_id, year - 1, quarter) IN (SELECT (company_id, year, quarter) FROM mart) AS has_prior
FROM mart
