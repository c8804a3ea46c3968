-- The latest visible row of each side, as text.
SELECT comparison_id, side, company_id, quarter_start, revenue_text, gross_text, operating_text,
       if(list_contains(visible, (quarter_start - INTERVAL 1 YEAR)::DATE), yoy_text, NULL) AS yoy_text
FROM (
    SELECT comparison_id, side, company_id, max(quarter_start) AS quarter_start, list(quarter_start) AS visible
    FROM ${_comparison_rows}
    GROUP BY ALL
)
JOIN ${report_format} USING (company_id, quarter_start)
