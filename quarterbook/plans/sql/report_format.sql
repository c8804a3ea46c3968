-- Every fact row's KPIs as text.
SELECT company_id, quarter_start,
       coalesce('$' || format('{:,.1f}B', revenue / 1e9), 'n/a') AS revenue_text,
       coalesce(format('{:.1f}%', gross_margin * 100), 'n/a') AS gross_text,
       coalesce(format('{:.1f}%', operating_margin * 100), 'n/a') AS operating_text,
       format('{:+.1f}%', revenue_yoy * 100) AS yoy_text
FROM ${profitability_mart}
