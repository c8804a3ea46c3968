-- The result rows of the logged forms of question, and of the headline question.
WITH asked AS (SELECT DISTINCT question FROM sql_requests),
dated AS (SELECT * FROM ${profitability_mart} WHERE quarter_start IS NOT NULL),
figures AS (
    SELECT * REPLACE (replace(measure, '_', ' ') AS measure)
    FROM dated UNPIVOT (value FOR measure IN (revenue, cost_of_revenue, gross_profit, operating_income, net_income,
                                              assets, liabilities, gross_margin, operating_margin, net_margin))
),
forms(kind, pattern) AS (VALUES
    ('trend', 'How did the (.+) of (\S+) move since (\d+)\?'),
    ('top', 'Which (\d+) companies had the best (.+) in (\d+)\?'),
    ('gap', 'When were (\S+) and (\S+) furthest apart on (.+)\?'),
    ('correlation', 'Does (.+) follow (.+) for each strategy\?()'),
    ('yearly', 'Total (.+) per year for (\S+)()'),
    ('drop', 'Biggest drop in (.+) at (\S+)\?()'),
    ('filers', 'List the filers with their (.+) in (\d+)()')
),
parsed AS (
    SELECT question, kind, regexp_extract(question, pattern, 1) AS one, regexp_extract(question, pattern, 2) AS two,
           regexp_extract(question, pattern, 3) AS three
    FROM asked JOIN forms ON regexp_full_match(question, pattern)
),
correlations AS (
    SELECT measure, replace(macro, '_', ' ') AS macro, strategy,
           CASE WHEN min(value) < max(value) AND min(level) < max(level) THEN corr(value, level) END AS r
    FROM figures UNPIVOT (level FOR macro IN (cpi, retail_sales, consumer_sentiment, unemployment, fed_funds))
    WHERE abs(value) <= 1
    GROUP BY ALL
),
changes AS (
    SELECT *, value - lag(value) OVER (PARTITION BY company_id, measure ORDER BY quarter_start) AS change FROM figures
)
SELECT question, company_id AS item, quarter_start AS period, value
FROM parsed JOIN figures ON kind = 'trend' AND measure = one AND company_id = two AND year >= try_cast(three AS INT)
UNION ALL
SELECT question, company_id, make_date(year, 1, 1), avg(value)
FROM parsed JOIN figures ON kind = 'top' AND measure = two AND year = try_cast(three AS INT) AND abs(value) <= 1
GROUP BY question, one, company_id, year
QUALIFY row_number() OVER (PARTITION BY question ORDER BY round(avg(value), 12) DESC, company_id) <= one::INT
UNION ALL
SELECT question, a.company_id, a.quarter_start, a.value - b.value
FROM parsed
JOIN figures a ON kind = 'gap' AND a.measure = three AND a.company_id = one
JOIN figures b ON b.measure = three AND b.company_id = two AND b.quarter_start = a.quarter_start
QUALIFY row_number() OVER (PARTITION BY question ORDER BY round(abs(a.value - b.value), 12) DESC, a.quarter_start) = 1
UNION ALL
SELECT 'Which quarter had the widest operating-margin gap?', NULL, quarter_start, margin_gap
FROM ${strategy_margin_gap}
QUALIFY row_number() OVER (ORDER BY round(abs(margin_gap), 12) DESC, quarter_start) = 1
UNION ALL
SELECT question, side, NULL, r
FROM (SELECT *, unnest(['cost leadership', 'differentiation']) AS side FROM parsed WHERE kind = 'correlation')
LEFT JOIN correlations ON measure = one AND macro = two AND strategy = side
UNION ALL
SELECT question, company_id, make_date(year, 1, 1),
       CASE WHEN measure IN ('assets', 'liabilities') THEN max_by(value, quarter_start) ELSE sum(value) END
FROM parsed JOIN figures ON kind = 'yearly' AND measure = one AND company_id = two
GROUP BY question, company_id, year, measure
UNION ALL
SELECT question, company_id, quarter_start, change
FROM parsed JOIN changes ON kind = 'drop' AND measure = one AND company_id = two AND change < 0
QUALIFY row_number() OVER (PARTITION BY question ORDER BY round(change, 12), quarter_start) = 1
UNION ALL
SELECT question, company_id, quarter_start, value
FROM parsed JOIN figures ON kind = 'filers' AND measure = one AND year = try_cast(two AS INT)
