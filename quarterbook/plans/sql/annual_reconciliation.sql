-- Annual flows against the quarters inside them.
WITH flows AS (
    SELECT * FROM ${resolve_facts}
    WHERE metric IN ('revenue', 'cost_of_revenue', 'gross_profit', 'operating_income', 'net_income')
),
summed AS (
    SELECT whole.company_id, whole.metric, whole.period_start, whole.period_end, whole.value AS annual_value,
           count(part.value) AS quarters, sum(part.value) AS quarter_sum
    FROM flows whole
    LEFT JOIN flows part
        ON part.company_id = whole.company_id AND part.metric = whole.metric AND part.period_type = 'quarter'
        AND part.period_start >= whole.period_start AND part.period_end <= whole.period_end
    WHERE whole.period_type = 'annual'
    GROUP BY ALL
)
SELECT *, if(quarters = 4, annual_value - quarter_sum, NULL) AS difference,
       CASE WHEN difference IS NULL THEN 'incomplete'
            WHEN abs(difference) < 1 THEN 'balanced' ELSE 'mismatch' END AS status
FROM summed
