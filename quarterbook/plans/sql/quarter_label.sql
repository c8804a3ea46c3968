-- The label of every fact row's quarter.
SELECT company_id, quarter_start, quarter_label FROM ${mart_scan}
