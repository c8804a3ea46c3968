-- The registered dollar facts in every company's current document.
SELECT company_id, company_name, cik, metric, concept, concept_priority, unit,
       start_date, end_date, val, fy, fp, form, filed, frame
FROM ${concept_tag}
JOIN ${company_tag} USING (document_id, cik)
