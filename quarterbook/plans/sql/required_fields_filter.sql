-- The raw facts that have a value and an end.
SELECT * FROM raw_facts WHERE val IS NOT NULL AND end_date IS NOT NULL
