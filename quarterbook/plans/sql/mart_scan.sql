-- The fact table with its quarter labels.
SELECT *, year || ' Q' || quarter AS quarter_label FROM ${profitability_mart}
