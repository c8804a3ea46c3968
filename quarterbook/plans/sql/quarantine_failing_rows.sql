-- The fact rows without a quarter or with an implausible gross or operating margin.
SELECT company_id, quarter_start, revenue, gross_margin, operating_margin,
       concat_ws(', ', if(quarter_start IS NULL, 'quarter_start not_null', NULL),
                 if(abs(gross_margin) > 1, 'gross_margin accepted_range', NULL),
                 if(abs(operating_margin) > 1, 'operating_margin accepted_range', NULL)) AS violations
FROM ${profitability_mart}
WHERE violations <> ''
