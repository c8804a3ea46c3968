-- The kind and size of every model.
SELECT 'stg_sec_financials' AS model_name, 'view' AS kind, count(*) AS row_count, 16 AS column_count FROM ${stage_facts}
UNION ALL SELECT 'stg_fred_macro', 'view', count(*), 6 FROM ${stage_macro}
UNION ALL SELECT 'int_quarterly_metrics', 'view', count(*), 20 FROM ${quarterly_metrics}
UNION ALL SELECT 'dim_company', 'table', count(*), 5 FROM ${company_dimension}
UNION ALL SELECT 'fct_profitability', 'table', count(*), 24 FROM ${profitability_mart}
