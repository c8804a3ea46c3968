-- The difference of both sides' margins.
SELECT *, margin_a - margin_b AS margin_gap FROM ${company_pivot} WHERE margin_gap IS NOT NULL
