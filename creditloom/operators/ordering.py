"""Global row numbers, running totals and exact quantiles.

An unpartitioned window would move every row to a single task. These operators range-partition the
data instead, process each partition in parallel, and add an offset for the preceding partitions.
Spark resamples range boundaries for every job, so range-partitioned data that is read twice is
materialized first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.schemas import KEY
from creditloom.storage.scratch import materialize

Order = Sequence[str | Column]

RANGE_ID_COLUMN = "_range"


def key_order(key: str = KEY, as_text: bool = False) -> Column:
    """Return the sort key for numeric (1, 2, 10) or lexicographic (1, 10, 2) ordering."""
    return F.col(key).cast("string") if as_text else F.col(key)


def order_by_key(df: DataFrame, key: str = KEY, as_text: bool = False) -> DataFrame:
    """Sort a table by its key, across all partitions."""
    return df.orderBy(key_order(key, as_text))


def preview(df: DataFrame, key: str = KEY, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the lowest non-null keys."""
    return order_by_key(df.dropna(subset=key), key).limit(n)


def with_range_id(df: DataFrame, order: Order) -> DataFrame:
    """Split into similarly sized range partitions by ``order`` and add their ID as ``_range``."""
    return df.repartitionByRange(*order).withColumn(
        RANGE_ID_COLUMN, F.spark_partition_id()
    )


def with_row_number(
    df: DataFrame, order: Order, name: str = "row_no", total: str | None = None
) -> DataFrame:
    """Add a 1-based row number by ``order``; ``total`` names an optional row count column."""
    helper_cols = {
        RANGE_ID_COLUMN: F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(helper_cols))

    # Collect one row per partition. The generated IDs are consecutive within a partition.
    partition_stats = (
        sorted_df.groupBy(RANGE_ID_COLUMN).agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, row_count = {}, 0
    for range_id, first_id, size in sorted(partition_stats):
        offsets[range_id] = row_count + 1 - first_id
        row_count += size
    offset_literals = (
        f"{offsets.get(range_id, 0)}L"
        for range_id in range(max(offsets, default=0) + 1)
    )

    new_cols = {
        name: F.expr(f"_place + array({', '.join(offset_literals)})[{RANGE_ID_COLUMN}]")
    }
    if total:
        new_cols[total] = F.lit(row_count).cast("long")
    return sorted_df.withColumns(new_cols).drop(*helper_cols)


def with_running_totals(
    df: DataFrame, order: Order, value_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<col>_so_far`` (inclusive running sum) and ``<col>_total`` within each group.

    ``order`` must be unique within a group, so aggregate tied rows first. That also prevents a
    very frequent value from skewing one partition.
    """
    partitioned = materialize(with_range_id(df, [*by, *order]))

    # Prepend an offset row to each range of a group, holding the sums of the preceding ranges.
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_range = partitioned.groupBy(*by, RANGE_ID_COLUMN).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offset_rows = per_range.select(
        *by,
        RANGE_ID_COLUMN,
        F.lit(True).alias("_opener"),
        *(F.sum(name).over(preceding_window).alias(name) for name in value_cols),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )

    running_window = (
        Window.partitionBy(*by, RANGE_ID_COLUMN)
        .orderBy(F.desc("_opener"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_cols = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in value_cols
    }
    new_cols |= {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in value_cols
    }
    with_totals = partitioned.unionByName(
        offset_rows, allowMissingColumns=True
    ).withColumns(new_cols)
    return with_totals.filter("_opener IS NULL").drop(RANGE_ID_COLUMN, "_opener")


def exact_quantiles(
    df: DataFrame, value_col: str, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact quantiles that split each group into ``num_bins`` equal-frequency bins.

    For a group with m non-null values, ``quantile_no`` k is the value of rank
    ceil(k * m / num_bins). Quantile 0 is the minimum and quantile ``num_bins`` is the maximum.
    """
    counts = (
        df.dropna(subset=value_col).groupBy(*by, value_col).agg(F.count("*").alias("n"))
    )
    quantile_ranges = with_running_totals(counts, [value_col], ["n"], by).select(
        *by,
        value_col,
        F.expr(
            f"if(n_so_far = n, 0, (n_so_far - n) * {num_bins} DIV n_total + 1) AS first_no"
        ),
        F.expr(f"n_so_far * {num_bins} DIV n_total AS last_no"),
    )
    quantile_no = F.expr(
        "explode(sequence(int(first_no), int(last_no))) AS quantile_no"
    )
    return quantile_ranges.filter("first_no <= last_no").select(
        *by, quantile_no, value_col
    )
