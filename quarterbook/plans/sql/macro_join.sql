-- Reported amounts beside the quarter's macro values.
SELECT * FROM ${quarterly_amounts} LEFT JOIN ${stage_macro} USING (quarter_start)
