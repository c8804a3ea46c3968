-- The resolved facts that the fact table shows.
SELECT *
FROM ${resolve_facts}
WHERE period_type = CASE
    WHEN metric IN ('revenue', 'cost_of_revenue', 'gross_profit', 'operating_income', 'net_income') THEN 'quarter'
    WHEN metric IN ('assets', 'liabilities') THEN 'instant'
END
