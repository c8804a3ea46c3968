-- The deepest of all falls from an earlier to a later quarter.
WITH usable AS (FROM ${profitability_mart} WHERE quarter_start IS NOT NULL AND abs(gross_margin) <= 1),
deepest AS (
    SELECT DISTINCT ON (company_id) company_id, high.gross_margin - low.gross_margin AS drawdown,
           high.quarter_start AS peak_quarter, low.quarter_start AS trough_quarter, high.gross_margin AS peak
    FROM usable high JOIN usable low USING (company_id)
    WHERE peak_quarter < trough_quarter AND drawdown > 0
    ORDER BY drawdown DESC, trough_quarter, peak DESC, peak_quarter DESC
)
SELECT * EXCLUDE (peak),
       (SELECT min(quarter_start) FROM usable
        WHERE company_id = deepest.company_id AND quarter_start > trough_quarter AND gross_margin >= peak)
           AS recovery_quarter
FROM deepest
