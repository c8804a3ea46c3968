-- Every amount resolved anew on each of its filing days, then merged into runs.
WITH facts AS (
    SELECT * FROM ${stage_facts} SEMI JOIN ${mart_sources} USING (metric, period_type)
    WHERE quarter_start IS NOT NULL AND filed IS NOT NULL
),
shown AS (
    SELECT DISTINCT ON (company_id, quarter_start, metric, valid_from)
           company_id, quarter_start, metric, valid_from, value
    FROM (SELECT DISTINCT company_id, quarter_start, metric, filed AS valid_from FROM facts)
    JOIN facts USING (company_id, quarter_start, metric)
    WHERE filed <= valid_from
    ORDER BY concept_priority, filed DESC, period_end DESC, value DESC
),
changes AS (
    FROM shown
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY company_id, quarter_start, metric ORDER BY valid_from)
)
SELECT company_id, quarter_start, metric, (row_number() OVER cell)::INT AS version_no, value, valid_from,
       lead(valid_from) OVER cell AS valid_to
FROM changes
WINDOW cell AS (PARTITION BY company_id, quarter_start, metric ORDER BY valid_from)
