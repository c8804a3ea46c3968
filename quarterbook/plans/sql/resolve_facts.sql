-- The winning fact of every company, quarter, metric and period type.
SELECT DISTINCT ON (company_id, quarter_start, metric, period_type)
       company_id, quarter_start, metric, period_type, concept, concept_priority, value,
       period_start, period_end, filed, form
FROM ${stage_facts}
ORDER BY concept_priority, filed DESC NULLS LAST, period_end DESC NULLS LAST, value DESC,
         period_start DESC NULLS LAST, concept, form NULLS FIRST
