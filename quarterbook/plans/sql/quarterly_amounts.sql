-- The reported amounts of every company and quarter.
SELECT company_id, quarter_start, amounts['revenue'] AS revenue, amounts['cost_of_revenue'] AS cost_of_revenue,
       amounts['gross_profit'] AS gross_profit, amounts['operating_income'] AS operating_income,
       amounts['net_income'] AS net_income, amounts['assets'] AS assets, amounts['liabilities'] AS liabilities
FROM (
    SELECT company_id, quarter_start, map_from_entries(list((metric, value))) AS amounts
    FROM ${mart_sources}
    GROUP BY ALL
)
