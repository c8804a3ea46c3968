"""Deduplication of facts that are reported under competing tags or in restated filings.

Precedence goes to the preferred tag, then the latest filing, the latest period end, the largest value, the latest
period start and the smallest concept name. Null dates rank last. The ordering is encoded as a struct and aggregated
with ``min``, which allows partial aggregation before the shuffle: a company that refiles often shuffles one row per
group and task rather than its full history.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.domain import METRICS
from quarterbook.functions.columns import to_sql_literals
from quarterbook.operators.staging import is_mart_input

FACT_GROUP_KEY = ("company_id", "quarter_start", "metric", "period_type")
COMPANY_QUARTER_KEY = ("company_id", "quarter_start")
CANDIDATES_SCHEMA = "company_id STRING, quarter_start DATE, " + ", ".join(
    f"{metric} STRUCT<filing_rank: BIGINT, value_rank: DOUBLE>" for metric in METRICS
)

_MAX_DATE_SENTINEL = 2**31 - 1
# A filing rank packs three fields into one integer: tag priority, filing day since year 1, and day within the quarter.
_PRIORITY_WEIGHT = 10**9
_FILING_DAY_WEIGHT = 100
_FILING_DAY_SQL = "coalesce(datediff(filed, DATE '0001-01-01') + 1, 0)"
_FILING_RANK_SQL = (
    f"concept_priority * {_PRIORITY_WEIGHT}L - {_FILING_DAY_SQL} * {_FILING_DAY_WEIGHT}"
)


def precedence_key() -> Column:
    """Return the struct that orders the facts of a group. Its minimum encodes all columns of the winning fact."""
    filed_rank, end_rank, start_rank = (
        f"coalesce(-unix_date({date_col}), {_MAX_DATE_SENTINEL}) AS {date_col}_rank"
        for date_col in ("filed", "period_end", "period_start")
    )
    return F.expr(
        f"struct(concept_priority, {filed_rank}, {end_rank}, -value AS value_rank, {start_rank}, concept, form)"
    )


def resolve_facts(
    staged: DataFrame, group: Sequence[str] = FACT_GROUP_KEY
) -> DataFrame:
    """Return the highest-precedence fact per ``group``, by default company, quarter, metric and period type."""
    output_exprs = {
        "concept": "best.concept",
        "concept_priority": "best.concept_priority",
        "value": "-best.value_rank",
        **{
            date_col: f"date_from_unix_date(-nullif(best.{date_col}_rank, {_MAX_DATE_SENTINEL}))"
            for date_col in ("period_start", "period_end", "filed")
        },
        "form": "best.form",
    }
    resolved = staged.groupBy(*group).agg(F.min(precedence_key()).alias("best"))
    return resolved.selectExpr(
        *group,
        *[
            f"{expr} AS {name}"
            for name, expr in output_exprs.items()
            if name not in group
        ],
    )


def standing() -> Column:
    """Pack a fact's tag priority and filing day into one integer rank. Lower ranks take precedence."""
    return F.expr(_FILING_RANK_SQL)


def claim() -> Column:
    """Build a candidate struct, a compact ``precedence_key`` for when only the winning value is needed.

    The first three sort fields are packed into one integer.
    """
    end_day = "coalesce(datediff(period_end, quarter_start), 0)"
    return F.expr(
        f"struct({_FILING_RANK_SQL} - {end_day} AS filing_rank, -value AS value_rank)"
    )


def get_candidate_value(column: str) -> Column:
    """Extract the amount from a candidate struct column."""
    return F.expr(f"-{column}.value_rank")


def get_candidate_filing_day(column: str) -> Column:
    """Extract the filing day number from a candidate struct column, or 0 if the filing date is unknown."""
    return F.expr(
        f"pmod(-{column}.filing_rank, {_PRIORITY_WEIGHT}) DIV {_FILING_DAY_WEIGHT}"
    )


def select_best_candidates(
    staged: DataFrame,
    group: Sequence[str] = COMPANY_QUARTER_KEY,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Deduplicate and pivot in one aggregation: one row per ``group``, with a best-candidate column per metric."""
    agg_exprs = [
        F.expr(f"min(claim) FILTER (WHERE metric = {to_sql_literals(name)}) AS {name}")
        for name in metrics
    ]
    candidates = staged.filter(
        is_mart_input() & F.expr(f"metric IN ({to_sql_literals(*metrics)})")
    ).withColumn("claim", claim())
    return candidates.groupBy(*group).agg(*agg_exprs)


def merge_candidates(
    existing: DataFrame,
    incoming: DataFrame,
    repartition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Merge two sets of candidates, keeping the best per key and metric. The merge is order-independent and idempotent.

    ``repartition_fn`` may first repartition the union by a column it derives from the company; the result keeps
    that column.
    """
    candidates = repartition_fn(existing.unionByName(incoming))
    return candidates.groupBy(*candidates.drop(*METRICS).columns).agg(
        *[F.min(name).alias(name) for name in METRICS]
    )


def claimed_amounts(claims: DataFrame) -> DataFrame:
    """Replace each metric's candidate struct with its amount."""
    return claims.withColumns(
        {name: get_candidate_value(name) for name in claims.columns if name in METRICS}
    )
