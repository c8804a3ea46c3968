-- The operating margins of the five companies with the most revenue.
WITH mart AS (FROM ${profitability_mart} WHERE quarter_start IS NOT NULL),
leaders AS (
    SELECT company_id, row_number() OVER (ORDER BY sum(revenue) DESC, company_id) AS place
    FROM mart
    WHERE revenue IS NOT NULL
    GROUP BY company_id
    QUALIFY place <= 5
)
SELECT quarter_start, (SELECT string_agg(company_id, ',' ORDER BY place) FROM leaders) AS leader_ids,
       margins[1] AS margin_1, margins[2] AS margin_2, margins[3] AS margin_3, margins[4] AS margin_4,
       margins[5] AS margin_5
FROM (
    SELECT quarter_start, map_from_entries(list((place, operating_margin))) AS margins
    FROM mart JOIN leaders USING (company_id)
    WHERE operating_margin IS NOT NULL
    GROUP BY ALL
)
