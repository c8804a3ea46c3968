-- Annual flows minus the nine months that start on the same day.
WITH flows AS (
    SELECT * FROM ${resolve_facts}
    WHERE metric IN ('revenue', 'cost_of_revenue', 'gross_profit', 'operating_income', 'net_income')
)
SELECT DISTINCT ON (whole.company_id, whole.metric, whole.quarter_start)
       whole.company_id, whole.metric, whole.quarter_start, whole.value AS annual_value, nine.value AS ytd9_value,
       whole.value - nine.value AS derived_value, own.value AS reported_value
FROM flows whole
JOIN flows nine USING (company_id, metric, period_start)
LEFT JOIN flows own
    ON own.company_id = whole.company_id AND own.metric = whole.metric
    AND own.quarter_start = whole.quarter_start AND own.period_type = 'quarter'
WHERE whole.period_type = 'annual' AND nine.period_type = 'ytd9'
ORDER BY nine.period_end DESC
