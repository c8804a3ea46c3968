-- Amounts that are not positive, or a hundred times away from the company's median.
WITH amounts AS (
    SELECT company_id, metric, quarter_start, value,
           median(value) FILTER (value > 0) OVER (PARTITION BY company_id, metric) AS typical_value
    FROM ${mart_sources}
    WHERE quarter_start IS NOT NULL AND metric IN ('revenue', 'cost_of_revenue', 'assets', 'liabilities')
)
SELECT *,
       CASE WHEN value < 0 THEN 'negative' WHEN value = 0 THEN 'zero'
            WHEN value > 100 * typical_value THEN 'too_large'
            WHEN 100 * value < typical_value THEN 'too_small' END AS finding
FROM amounts
WHERE finding IS NOT NULL
