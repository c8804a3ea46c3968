-- Quarters whose reported gross profit is at least a dollar away from revenue minus cost.
WITH sources AS ${mart_sources}
SELECT company_id, quarter_start, profit.value AS reported, sales.value - cost.value AS derived,
       reported - derived AS difference,
       profit.filed IS DISTINCT FROM sales.filed OR profit.filed IS DISTINCT FROM cost.filed AS mixed_filings
FROM (FROM sources WHERE metric = 'gross_profit') profit
JOIN (FROM sources WHERE metric = 'revenue') sales USING (company_id, quarter_start)
JOIN (FROM sources WHERE metric = 'cost_of_revenue') cost USING (company_id, quarter_start)
WHERE abs(difference) >= 1
