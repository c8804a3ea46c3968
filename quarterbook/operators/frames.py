"""General-purpose DataFrame utilities that keep work distributed across the cluster."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from quarterbook.functions.columns import ColumnOrName, explode_rows
from quarterbook.sources.scratch import materialize

ROWS_PER_SALT_BUCKET = 20_000
MAX_HOT_KEYS = 10_000

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a projected expression everywhere the filter references it. The optimizer
    cannot do that through a generator, while filters on the other columns are still pushed down to
    the scan.
    """
    return rows.select(
        *[name for name in rows.columns if name not in columns], explode_rows(columns)
    )


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[ColumnOrName], output_column: str = "row_no"
) -> DataFrame:
    """Number all rows from 1 in the given order, without moving them to a single partition.

    The rows are range-partitioned, sorted and checkpointed. A row's number is its position within its partition
    plus the sizes of all preceding partitions. The output partitions preserve that order. End ``order_by`` with a
    unique key so that the numbering is deterministic and equal values can be split across partitions.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        sorted_rows.withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return with_ids.withColumn(
        output_column,
        partition_offset + col(output_column).bitwiseAND(2**_ROW_OFFSET_BITS - 1),
    )


def compute_group_medians(
    numbered: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the exact ``median``, ``size`` and ``first_row`` number for each of a few very large groups.

    ``numbered`` must come from ``add_global_row_number``, ordered by group and then by value, so the median is a
    lookup of two row numbers. The groups are broadcast, so their count must not grow with the data.
    """
    groups = numbered.groupBy(*group_columns).agg(
        F.min("row_no").alias("first_row"), count("*").alias("size")
    )
    middle_row_numbers = array(
        expr("first_row + (size - 1) DIV 2"), expr("first_row + size DIV 2")
    )
    median_positions = groups.withColumn("row_no", explode(middle_row_numbers))
    median_rows = numbered.select("row_no", value_column).join(
        broadcast(median_positions), "row_no"
    )
    return median_rows.groupBy(*group_columns, "first_row", "size").agg(
        avg(value_column).alias("median")
    )


def salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: ColumnOrName,
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed table to one with few rows per key, salting hot keys. Supports inner, left, semi and anti joins.

    Rows with a hot key, including null, are split into salt buckets by a hash of ``spread_by``, and only the
    matching ``lookup`` rows are replicated to each bucket. The broadcast list holds at most the ``MAX_HOT_KEYS``
    largest keys; a key beyond that limit has less than ``1 / MAX_HOT_KEYS`` of the rows and is joined unsalted.
    If the ``count`` of each key in ``skewed`` is already available, pass it as ``sizes`` to save a scan.
    """
    sizes = skewed.groupBy(key).count() if sizes is None else sizes
    largest_keys = (
        sizes.filter(col("count") > rows_per_slice)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(
        largest_keys.select(key, ceil(col("count") / rows_per_slice)).toDF(
            "hot_key", "slices"
        )
    )
    is_hot = col(key).eqNullSafe(col("hot_key"))
    num_buckets = coalesce("slices", lit(1))
    salted = skewed.join(hot_keys, is_hot, "left").withColumn(
        "slice_no", pmod(xxhash64(spread_by), num_buckets)
    )
    replicated = lookup.join(hot_keys, is_hot, "left").withColumn(
        "slice_no", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted.drop(*hot_keys.columns)
        .join(replicated.drop(*hot_keys.columns), [key, "slice_no"], how)
        .drop("slice_no")
    )
