-- The fact table after all deliveries, compared with the one before.
SELECT merged.*,
       CASE WHEN earlier.company_id IS NULL THEN 'inserted'
            WHEN [merged.revenue, merged.cost_of_revenue, merged.gross_profit, merged.operating_income,
                  merged.net_income, merged.assets, merged.liabilities, merged.revenue_yoy]
                 IS DISTINCT FROM
                 [earlier.revenue, earlier.cost_of_revenue, earlier.gross_profit, earlier.operating_income,
                  earlier.net_income, earlier.assets, earlier.liabilities, earlier.revenue_yoy] THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM ${stream_mart_refresh} merged
LEFT JOIN ${profitability_mart} earlier
    ON merged.company_id = earlier.company_id AND merged.quarter_start IS NOT DISTINCT FROM earlier.quarter_start
