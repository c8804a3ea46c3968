-- The dollar entries under registered concepts, with metric and priority.
SELECT concept, entries.* EXCLUDE (concept), metric, concept_priority
FROM ${unit_filter} entries
JOIN (
    SELECT metric, unnest(concepts) AS concept, (generate_subscripts(concepts, 1) - 1)::INT AS concept_priority
    FROM concept_registry
) USING (concept)
