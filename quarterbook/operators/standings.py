"""Margin rankings among companies with the same strategy, and their year-over-year persistence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    sequence,
)

from quarterbook.functions.periods import prior_year_value
from quarterbook.operators.frames import (
    ROWS_PER_SALT_BUCKET,
    compute_group_medians,
    add_global_row_number,
)
from quarterbook.operators.mart import filter_known_strategies, filter_plausible_margins


def rank_peer_margins(
    mart: DataFrame,
    margin: str = "operating_margin",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Rank margins in descending order within each strategy and quarter, and add the exact peer median.

    Peer groups grow with the number of companies, so ranks come from a global row number rather than a window
    per group. Tied margins share the lowest rank. The join that looks up ties is salted with ``slice_no``, which
    avoids skew when most peers report the same margin.
    """
    peer_key = ["strategy", "quarter_start"]
    margins = filter_known_strategies(filter_plausible_margins(mart, margin)).select(
        "company_id", *peer_key, margin
    )
    numbered = add_global_row_number(margins, [*peer_key, desc(margin), "company_id"])
    salted = numbered.withColumn("slice_no", expr(f"row_no DIV {rows_per_slice}"))
    ties = (
        salted.groupBy(*peer_key, margin)
        .agg(
            F.min("row_no").alias("run_start"),
            count("*").alias("run_length"),
            sequence(F.min("slice_no"), F.max("slice_no")).alias("slices"),
        )
        .filter(col("run_length") > 1)
        .select(*peer_key, margin, "run_start", explode("slices").alias("slice_no"))
    )
    return (
        salted.join(ties, [*peer_key, margin, "slice_no"], "left")
        .join(broadcast(compute_group_medians(numbered, peer_key, margin)), peer_key)
        .select(
            "company_id",
            "quarter_start",
            "strategy",
            margin,
            (coalesce("run_start", "row_no") - col("first_row") + 1).alias(
                "margin_rank"
            ),
            col("size").alias("peer_count"),
            col("median").alias("peer_median"),
        )
    )


def compute_margin_persistence(ranks: DataFrame) -> DataFrame:
    """Compute the year-over-year transition matrix of margin quintiles per strategy. Quintile 1 is the highest."""
    quintile = expr("CAST(5 * (margin_rank - 1) DIV peer_count + 1 AS INT)")
    transitions = (
        ranks.select(
            "strategy",
            prior_year_value(quintile).alias("from_quintile"),
            quintile.alias("to_quintile"),
        )
        .dropna()
        .groupBy("strategy", "from_quintile", "to_quintile")
        .agg(count("*").alias("moves"))
    )
    from_quintile_total = F.sum("moves").over(
        Window.partitionBy("strategy", "from_quintile")
    )
    return transitions.withColumn("share", col("moves") / from_quintile_total)
