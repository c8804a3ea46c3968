"""Supported question kinds, each with its phrasing patterns, SQL query and answer template.

A pattern must match the whole question, so a question with an extra qualifier matches nothing rather than being
answered with the qualifier ignored. Every query returns ``item``, ``period`` and ``value`` for each row of the
parameter table ``ask``, reading the fact table in long format as ``figures``.
"""

from dataclasses import dataclass

from quarterbook.domain import (
    BALANCE_METRICS,
    COST_LEADERSHIP,
    DIFFERENTIATION,
    MACROS,
    MARGINS,
    METRICS,
    PLAUSIBLE_MARGIN_RANGE,
    STRATEGIES,
)

NUMBER_WORDS = (
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
)
MEASURE_COLUMNS = (*METRICS, *MARGINS, "revenue_yoy AS revenue_growth")

# Maps each pattern placeholder to the query parameter it captures and the regex it matches.
PLACEHOLDERS = {
    "margin": ("measure", "|".join(MARGINS)),
    "figure": ("measure", "|".join(METRICS + MARGINS)),
    "measure": ("measure", "|".join((*METRICS, *MARGINS, "revenue_growth"))),
    "macro": ("macro", "|".join(MACROS)),
    "company": ("company_id", r"[\w.-]+?"),
    "other": ("other_id", r"[\w.-]+?"),
    "year": ("year", "[0-9]{4}"),
    "places": ("places", "|".join(("[0-9]+", *NUMBER_WORDS))),
}

_PLAUSIBLE_MARGIN_SQL = f"(measure NOT IN {MARGINS} OR value BETWEEN {PLAUSIBLE_MARGIN_RANGE[0]} AND {PLAUSIBLE_MARGIN_RANGE[1]})"
_POOLED_MARGIN_SQL = "sum(value * sales) FILTER (WHERE strategy = '{0}') / sum(sales) FILTER (WHERE strategy = '{0}')"
_SUMMARY_PREFIX_PATTERN = (
    "(?:what is the )?(?:average|mean|largest|smallest|range of|both ends of)"
)
_SUMMARY_SQL = f"""SELECT {{0}}, item, CAST(NULL AS DATE) AS period, value
               FROM (SELECT {{0}}, max(value) AS highest, min(value) AS lowest, avg(value) AS mean
                     FROM ask JOIN figures USING ({{0}}) WHERE {_PLAUSIBLE_MARGIN_SQL} GROUP BY ALL)
               UNPIVOT (value FOR item IN (highest, lowest, mean))"""


def _build_extreme_change_sql(sort_expr: str) -> str:
    """Build SQL for the ``period`` and ``value`` of the ``change`` that minimizes ``sort_expr``, earliest on ties."""
    sort_key = f"(round({sort_expr}, 12), quarter_start)"
    return f"min_by(quarter_start, {sort_key}) AS period, min_by(change, {sort_key}) AS value"


@dataclass(frozen=True)
class QuestionKind:
    """A supported kind of question. If ``details`` includes ``places``, only the top ``places`` values are returned.

    The ``sentence`` template can reference the parameters in ``details`` and these result fields: ``size``,
    ``first_period``, ``first_value``, ``last_period``, ``last_value``, ``best_item``, ``lowest`` and ``highest``.
    """

    name: str
    phrasings: tuple[str, ...]
    details: tuple[str, ...]
    select: str
    sentence: str


# Questions whose result is a table of companies, strategies or periods.
TABLE_KINDS = (
    QuestionKind(
        "trend",
        (
            "how (?:did|has) (?:the )?{measure} (?:of|at) {company} (?:moved?|changed?|developed|develop) since {year}",
        ),
        ("measure", "company_id", "year"),
        """SELECT ask.*, company_id AS item, quarter_start AS period, value
           FROM ask JOIN figures USING (company_id, measure) WHERE figures.year >= ask.year""",
        "The {measure} of {company_id} went from {first_value} in {first_period} to {last_value} in {last_period}.",
    ),
    QuestionKind(
        "top",
        (
            "(?:who|which company|which {places} companies) had the (?:best|highest|fastest) {measure} in {year}",
            "top {places} companies by {measure} in {year}",
        ),
        ("measure", "year", "places"),
        f"""SELECT measure, year, company_id AS item, make_date(year, 1, 1) AS period, avg(value) AS value
            FROM figures SEMI JOIN ask USING (measure, year) WHERE {_PLAUSIBLE_MARGIN_SQL} GROUP BY ALL""",
        "{best_item} heads the top {size} by mean quarterly {measure} in {year}, with {highest}.",
    ),
    QuestionKind(
        "gap",
        ("when were {company} and {other} f[au]rthest apart (?:on|in) {measure}",),
        ("measure", "company_id", "other_id"),
        f"""SELECT measure, company_id, other_id, company_id AS item, {_build_extreme_change_sql("-abs(change)")}
            FROM (SELECT /*+ MERGE(b) */ ask.*, a.quarter_start, a.value - b.value AS change
                  FROM ask JOIN figures a ON a.company_id = ask.company_id AND a.measure = ask.measure
                  JOIN (SELECT * FROM figures f SEMI JOIN ask ON f.company_id = other_id AND f.measure = ask.measure) b
                    ON b.company_id = other_id AND b.measure = ask.measure AND b.quarter_start = a.quarter_start)
            GROUP BY ALL""",
        "The {measure} of {company_id} was furthest from that of {other_id} in {first_period}, by {first_value}.",
    ),
    QuestionKind(
        "strategy_gap",
        (
            "(?:which quarter had|when was) the widest {margin} gap(?: between the (?:two )?strategies)?",
            "when were (?:the (?:two )?strategies|cost leaders and differentiators) f[au]rthest apart on {margin}",
        ),
        ("measure",),
        f"""SELECT measure, CAST(NULL AS STRING) AS item, {_build_extreme_change_sql("-abs(change)")}
            FROM (SELECT measure, quarter_start,
                         {_POOLED_MARGIN_SQL.format(COST_LEADERSHIP)} - {_POOLED_MARGIN_SQL.format(DIFFERENTIATION)} AS change
                  FROM figures SEMI JOIN ask USING (measure) WHERE {_PLAUSIBLE_MARGIN_SQL} GROUP BY ALL)
            WHERE change IS NOT NULL GROUP BY measure""",
        "The {measure} of cost leaders was furthest from that of differentiators in {first_period}, by {first_value}.",
    ),
    QuestionKind(
        "correlation",
        (
            "does (?:the )?{margin} (?:follow|track|correlate with) (?:the )?{macro} (?:for each|by|per) strategy",
        ),
        ("measure", "macro"),
        f"""SELECT measure, macro, strategy AS item, CAST(NULL AS DATE) AS period, r AS value
            FROM (SELECT *, explode(array{STRATEGIES}) AS strategy FROM ask)
            LEFT JOIN (SELECT measure, macro, strategy,
                              try_divide(covar_pop(value, level), stddev_pop(value) * stddev_pop(level)) AS r
                       FROM (SELECT * FROM figures SEMI JOIN ask USING (measure) WHERE {_PLAUSIBLE_MARGIN_SQL})
                            UNPIVOT (level FOR macro IN ({", ".join(MACROS)}))
                       WHERE strategy IN {STRATEGIES} GROUP BY ALL) USING (measure, macro, strategy)""",
        "The correlation of {measure} with {macro} is {first_value:plain} for cost leaders "
        "and {last_value:plain} for differentiators.",
    ),
    QuestionKind(
        "yearly",
        ("(?:total )?{figure} (?:per|by|each) year (?:for|of|at) {company}",),
        ("measure", "company_id"),
        f"""SELECT measure, company_id, company_id AS item, make_date(year, 1, 1) AS period,
                   CASE WHEN measure IN {BALANCE_METRICS} THEN max_by(value, quarter_start)
                        WHEN measure IN {MARGINS} THEN sum(value * sales) / sum(sales)
                        ELSE sum(value) END AS value
            FROM ask JOIN figures USING (company_id, measure) GROUP BY measure, company_id, year""",
        "Over {size} year(s), the yearly {measure} of {company_id} went from {first_value} in {first_period:year} "
        "to {last_value} in {last_period:year}.",
    ),
    QuestionKind(
        "drop",
        (
            "(?:what was the )?(?:biggest|largest) (?:drop|fall|decline) in {measure} (?:at|of|for) {company}",
        ),
        ("measure", "company_id"),
        f"""SELECT measure, company_id, company_id AS item, {_build_extreme_change_sql("change")}
            FROM (SELECT ask.*, quarter_start,
                         value - lag(value) OVER (PARTITION BY company_id, measure ORDER BY quarter_start) AS change
                  FROM ask JOIN figures USING (company_id, measure))
            WHERE change < 0 GROUP BY ALL""",
        "The biggest drop in {measure} at {company_id} was {first_value:unsigned}, in {first_period}.",
    ),
    QuestionKind(
        "filers",
        ("list (?:all )?(?:the )?(?:filers|companies) with their {measure} in {year}",),
        ("measure", "year"),
        "SELECT ask.*, company_id AS item, quarter_start AS period, value FROM ask JOIN figures USING (measure, year)",
        "Filers reported {measure} for {size} quarter(s) of {year}, between {lowest} and {highest}.",
    ),
)

# Questions about a measure's summary statistics. The ``item`` column holds the name of each statistic.
SUMMARY_KINDS = (
    QuestionKind(
        "company_range",
        (_SUMMARY_PREFIX_PATTERN + " {measure} (?:at|of|for) {company}",),
        ("measure", "company_id"),
        _SUMMARY_SQL.format("measure, company_id"),
        "At {company_id}, quarterly {measure} averages {last_value} and ranges from {lowest} to {highest}.",
    ),
    QuestionKind(
        "overall_range",
        (_SUMMARY_PREFIX_PATTERN + " {measure}",),
        ("measure",),
        _SUMMARY_SQL.format("measure"),
        "Over all companies, quarterly {measure} averages {last_value} and ranges from {lowest} to {highest}.",
    ),
)
QUESTION_KINDS = TABLE_KINDS + SUMMARY_KINDS
