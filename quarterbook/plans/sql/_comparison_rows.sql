-- Every comparison's settings beside each fact row of either side within its years.
SELECT *,
       CASE margin_name WHEN 'gross_margin' THEN gross_margin WHEN 'operating_margin' THEN operating_margin
                        WHEN 'net_margin' THEN net_margin END AS margin
FROM (SELECT *, unnest(['a', 'b']) AS side, unnest([company_a, company_b]) AS company_id FROM comparisons)
JOIN ${profitability_mart} USING (company_id)
WHERE year BETWEEN coalesce(year_from, year) AND coalesce(year_to, year)
