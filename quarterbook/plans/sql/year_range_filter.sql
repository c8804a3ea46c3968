-- The quarters that each side of each comparison sees.
SELECT comparison_id, side, company_id, quarter_start FROM ${_comparison_rows}
