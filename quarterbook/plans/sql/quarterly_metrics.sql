-- Amounts with margins, growth over the row four places earlier, and macro context.
WITH numbered AS (
    SELECT * REPLACE (ifnull(gross_profit, revenue - cost_of_revenue) AS gross_profit),
           if(revenue > 0, revenue, NULL) AS sales,
           row_number() OVER (PARTITION BY company_id ORDER BY quarter_start NULLS LAST) AS place
    FROM ${quarterly_amounts}
),
bases AS (SELECT company_id, place + 4 AS place, revenue AS base FROM numbered WHERE revenue <> 0)
SELECT company_id, quarter_start, year(quarter_start)::INT AS year, quarter(quarter_start)::INT AS quarter,
       numbered.* EXCLUDE (company_id, quarter_start, sales, place),
       gross_profit / sales AS gross_margin, operating_income / sales AS operating_margin,
       net_income / sales AS net_margin, revenue / base - 1 AS revenue_yoy,
       economy.* EXCLUDE (quarter_start)
FROM numbered
LEFT JOIN bases USING (company_id, place)
LEFT JOIN ${stage_macro} economy USING (quarter_start)
