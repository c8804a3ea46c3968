-- Complete raw facts with strict dates.
SELECT * EXCLUDE (period_days, quarter_start, period_type) FROM ${stage_facts}
