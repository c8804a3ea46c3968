-- Complete raw facts, with strict dates, their calendar quarter and their period type.
WITH dates AS (
    SELECT text, try_cast(text AS DATE) AS day
    FROM (SELECT DISTINCT unnest([start_date, end_date, filed]) AS text FROM raw_facts)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
),
bands (name, shortest, longest) AS (
    VALUES ('quarter', 80, 100), ('half', 170, 195), ('ytd9', 260, 285), ('annual', 350, 380)
)
SELECT company_id, company_name, cik, metric, concept, concept_priority, val AS value,
       opens.day AS period_start, closes.day AS period_end, fy, fp, form, filing.day AS filed,
       (closes.day - opens.day)::INT AS period_days,
       make_date(year(closes.day), quarter(closes.day) * 3 - 2, 1) AS quarter_start,
       coalesce(bands.name, if(closes.day - opens.day IS NULL, 'instant', 'other')) AS period_type
FROM raw_facts
LEFT JOIN dates opens ON opens.text = start_date
LEFT JOIN dates closes ON closes.text = end_date
LEFT JOIN dates filing ON filing.text = raw_facts.filed
LEFT JOIN bands ON closes.day - opens.day BETWEEN shortest AND longest
WHERE val IS NOT NULL AND end_date IS NOT NULL
