-- Each concept's best fact against the winner of its group.
WITH rival AS (
    SELECT DISTINCT ON (company_id, quarter_start, metric, period_type, concept) *
    FROM ${stage_facts}
    ORDER BY concept_priority, filed DESC NULLS LAST, period_end DESC NULLS LAST, value DESC
)
SELECT company_id, quarter_start, metric, period_type, rival.concept AS rival_concept, winner.concept, winner.value,
       rival.value AS rival_value, coalesce(rival.filed > winner.filed, false) AS rival_is_newer
FROM ${resolve_facts} winner
JOIN rival USING (company_id, quarter_start, metric, period_type)
WHERE rival.concept <> winner.concept AND rival.value <> winner.value
