-- Sums over four complete calendar quarters.
WITH mart AS ${completed_mart},
summed AS (
    SELECT company_id, now.quarter_start, now.assets, now.liabilities,
           if(count(part.revenue) = 4, sum(part.revenue), NULL) AS ttm_revenue,
           if(count(part.operating_income) = 4, sum(part.operating_income), NULL) AS ttm_operating_income,
           if(count(part.net_income) = 4, sum(part.net_income), NULL) AS ttm_net_income
    FROM mart now JOIN mart part USING (company_id)
    WHERE part.quarter_start BETWEEN now.quarter_start - INTERVAL 9 MONTH AND now.quarter_start
    GROUP BY ALL
)
SELECT * EXCLUDE (assets, liabilities),
       if(ttm_revenue > 0, ttm_operating_income / ttm_revenue, NULL) AS ttm_operating_margin,
       if(assets > 0, ttm_net_income / assets, NULL) AS return_on_assets,
       if(assets > 0, liabilities / assets, NULL) AS leverage
FROM summed
