-- The widest of all gaps between a company and every rival.
WITH usable AS (FROM ${_labelled_rows} WHERE abs(operating_margin) <= 1)
SELECT DISTINCT ON (own.company_id) own.company_id, own.strategy, rival.company_id AS rival_id, quarter_start,
       own.operating_margin - rival.operating_margin AS margin_gap
FROM usable own JOIN usable rival USING (quarter_start)
WHERE own.strategy <> rival.strategy
ORDER BY abs(margin_gap) DESC, quarter_start, rival_id
