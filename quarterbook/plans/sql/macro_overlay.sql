-- Every quarter within a comparison's years, with its series and both margins.
SELECT comparison_id, quarter_start, margin_a, margin_b,
       CASE macro_name WHEN 'cpi' THEN cpi WHEN 'retail_sales' THEN retail_sales
                       WHEN 'consumer_sentiment' THEN consumer_sentiment WHEN 'unemployment' THEN unemployment
                       WHEN 'fed_funds' THEN fed_funds END AS macro_value
FROM comparisons
JOIN ${macro_by_quarter} ON year BETWEEN coalesce(year_from, year) AND coalesce(year_to, year)
LEFT JOIN ${company_pivot} USING (comparison_id, quarter_start)
