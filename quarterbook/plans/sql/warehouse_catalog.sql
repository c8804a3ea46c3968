-- Every column of every model, with its type and its nulls.
WITH stg_sec_financials AS (FROM ${stage_facts}),
stg_fred_macro AS (FROM ${stage_macro}),
int_quarterly_metrics AS (FROM ${quarterly_metrics}),
dim_company AS (FROM ${company_dimension}),
fct_profitability AS (FROM ${profitability_mart}),
listed AS (
    SELECT 'stg_sec_financials' AS model_name, 'view' AS kind, row_number() OVER () AS place, column_name, column_type,
           (SELECT count(*) FROM stg_sec_financials) AS row_count FROM (DESCRIBE FROM stg_sec_financials)
    UNION ALL
    SELECT 'stg_fred_macro', 'view', row_number() OVER (), column_name, column_type,
           (SELECT count(*) FROM stg_fred_macro) FROM (DESCRIBE FROM stg_fred_macro)
    UNION ALL
    SELECT 'int_quarterly_metrics', 'view', row_number() OVER (), column_name, column_type,
           (SELECT count(*) FROM int_quarterly_metrics) FROM (DESCRIBE FROM int_quarterly_metrics)
    UNION ALL
    SELECT 'dim_company', 'table', row_number() OVER (), column_name, column_type,
           (SELECT count(*) FROM dim_company) FROM (DESCRIBE FROM dim_company)
    UNION ALL
    SELECT 'fct_profitability', 'table', row_number() OVER (), column_name, column_type,
           (SELECT count(*) FROM fct_profitability) FROM (DESCRIBE FROM fct_profitability)
),
filled(model_name, column_name, value_count) AS (
    SELECT 'stg_sec_financials', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM stg_sec_financials) ON *)
    UNION ALL
    SELECT 'stg_fred_macro', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM stg_fred_macro) ON *)
    UNION ALL
    SELECT 'int_quarterly_metrics', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM int_quarterly_metrics) ON *)
    UNION ALL
    SELECT 'dim_company', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_company) ON *)
    UNION ALL
    SELECT 'fct_profitability', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM fct_profitability) ON *)
)
SELECT model_name, kind, place::INT AS column_no, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       row_count, row_count - value_count AS null_count
FROM listed JOIN filled USING (model_name, column_name)
