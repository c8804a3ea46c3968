-- Unregistered concepts, and the metric with which most of their figures agree.
WITH figures AS (
    SELECT DISTINCT cik, concept, start_date, end_date, val
    FROM ${unit_filter} JOIN ${current_filings} USING (document_id, cik)
    WHERE end_date IS NOT NULL AND val <> 0
),
listed AS (SELECT metric, unnest(concepts) AS concept FROM concept_registry),
unlisted AS (FROM figures ANTI JOIN listed USING (concept)),
agreeing AS (
    SELECT DISTINCT unlisted.*, known.metric
    FROM unlisted
    JOIN (FROM figures JOIN listed USING (concept)) known USING (cik, end_date, val)
    WHERE unlisted.start_date IS NOT DISTINCT FROM known.start_date
),
best AS (
    SELECT DISTINCT ON (concept) concept, metric, count(*) AS hits FROM agreeing GROUP BY ALL ORDER BY hits DESC, metric
)
SELECT concept, count(DISTINCT cik) AS filers, count(*) AS figures, max(metric) AS best_metric,
       coalesce(max(hits), 0) / count(*) AS agreement
FROM unlisted LEFT JOIN best USING (concept)
GROUP BY concept
