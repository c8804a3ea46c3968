-- The years of the fact table.
SELECT DISTINCT year FROM ${profitability_mart} WHERE year IS NOT NULL ORDER BY year
