-- The fact table over loaded and delivered facts together.
WITH all_facts AS ${stack_sources}
SELECT * FROM (WITH raw_facts AS (FROM all_facts) FROM ${profitability_mart})
