-- The fact table by company and quarter.
SELECT * FROM ${profitability_mart} ORDER BY company_id, quarter_start NULLS LAST
