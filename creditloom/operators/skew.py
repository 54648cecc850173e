"""Skew-aware joins for tables in which a few keys account for many of the rows.

Non-skewed keys use a regular join, which preserves filter pushdown and lets later steps reuse the
shuffle. Only hot keys are handled separately.
"""

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import quoted
from creditloom.operators.frames import union_all
from creditloom.settings import BROADCAST_KEYS, HOT_KEY_ROWS
from creditloom.storage.scratch import materialize

# Expected number of sampled rows for a key that is exactly at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 100


def detect_hot_keys(df: DataFrame, key: str, min_rows: int) -> list[Any]:
    """Return the keys with roughly ``min_rows`` rows or more, estimated by sampling the key column.

    If there are more than ``spark.creditloom.broadcastKeys``, the table is so large that most of
    them are far from filling a task. The threshold is then raised to the row count divided by that
    limit, which bounds the number of keys. This only affects join distribution, never join results.
    """

    def sample_hot_keys(threshold: float) -> DataFrame:
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
        counts = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
        return counts.filter(F.col("count") >= threshold * fraction)

    limit = BROADCAST_KEYS.of(df.sparkSession)
    hot_keys = sample_hot_keys(min_rows).limit(limit + 1).toArrow()
    if hot_keys.num_rows > limit:
        hot_keys = sample_hot_keys(df.count() / limit).toArrow()
    return sorted(hot_keys[key].to_pylist())


def skew_aware_lookup_join(
    log_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["inner", "left"],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join log rows that have a non-null key to a lookup table, then apply ``transform``.

    ``lookup_df`` must have at most one row per key. Hot keys use a broadcast join, so their log
    rows are not shuffled. ``transform`` is applied separately to the hot keys and to the rest, so
    it must process each key independently.

    The remaining rows use a shuffle hash join, so no task buffers or sorts the log.
    """
    hot_keys = detect_hot_keys(log_df, key, HOT_KEY_ROWS.of(log_df.sparkSession))
    non_null_df = log_df.filter(F.col(key).isNotNull())
    hinted_lookup_df = lookup_df.hint("shuffle_hash")
    if not hot_keys:
        return transform(non_null_df.join(hinted_lookup_df, key, how))
    is_hot = _is_key_in(key, hot_keys)
    regular_df = non_null_df.filter(~is_hot).join(hinted_lookup_df, key, how)
    hot_df = non_null_df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), key, how
    )
    return transform(regular_df).unionByName(transform(hot_df))


def salted_outer_join(
    tables: Sequence[DataFrame], key: str, non_unique_indices: Collection[int]
) -> DataFrame:
    """Full outer join tables that have no null keys, salting hot keys to spread them across tasks.

    A key may have duplicates in the tables at ``non_unique_indices``. The product of its row counts
    determines whether it is hot and how many salts it gets. Its rows in the table where it is most
    frequent are distributed across the salts, and its rows in the others are replicated to each.
    """
    salting_plan = (
        _build_salting_plan(tables, key, non_unique_indices)
        if non_unique_indices
        else None
    )
    if salting_plan is None:
        return _full_outer_join_all(tables, [key])
    regular_df = _full_outer_join_all(
        [table.join(salting_plan, key, "left_anti") for table in tables], [key]
    )
    salted_tables = [
        _salt(table, salting_plan, key, index) for index, table in enumerate(tables)
    ]
    # Drop replicated rows that match no distributed row: they only come from unused salts.
    marker_columns = [f"_dealt_{index}" for index in range(len(tables))]
    hot_df = _full_outer_join_all(salted_tables, [key, "_salt"]).filter(
        F.coalesce(*marker_columns)
    )
    return regular_df.unionByName(hot_df.drop("_salt", *marker_columns))


def _full_outer_join_all(tables: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    return reduce(lambda joined, table: joined.join(table, keys, "full"), tables)


def _build_salting_plan(
    tables: Sequence[DataFrame], key: str, non_unique_indices: Collection[int]
) -> DataFrame | None:
    """Return each hot key with its number of ``_salts`` and the index of its ``_largest`` table."""
    spark = tables[0].sparkSession
    keys_df = union_all(
        tables[index].select(key, F.lit(index).alias("place"))
        for index in non_unique_indices
    )
    count_exprs = {
        index: f"greatest(count_if(place = {index}), 1D)"
        for index in non_unique_indices
    }
    largest_expr = f"greatest((0D, -1), {', '.join(f'({n}, {index})' for index, n in count_exprs.items())})"
    num_tasks_expr = (
        f"ceil({' * '.join(count_exprs.values())} / {HOT_KEY_ROWS.of(spark)})"
    )
    salting_plan = (
        keys_df.groupBy(key)
        .agg(
            F.expr(
                f"int(least({num_tasks_expr}, {largest_expr}.col1, {_get_shuffle_partitions(tables[0])})) AS _salts"
            ),
            F.expr(f"{largest_expr}.col2 AS _largest"),
        )
        .filter("_salts > 1")
    )
    limit = BROADCAST_KEYS.of(spark)
    collected_plan = salting_plan.limit(limit + 1).toArrow()
    if collected_plan.num_rows > limit:
        return materialize(salting_plan)
    return (
        F.broadcast(spark.createDataFrame(collected_plan))
        if collected_plan.num_rows
        else None
    )


def _salt(
    table: DataFrame, salting_plan: DataFrame, key: str, table_index: int
) -> DataFrame:
    """Return the table's hot key rows with a ``_salt`` column added."""
    columns = [quoted(name) for name in table.columns]
    hot_df = table.join(salting_plan, key)
    replicated_df = hot_df.filter(F.col("_largest") != table_index).selectExpr(
        *columns, "explode(sequence(0, _salts - 1)) AS _salt"
    )
    # Identical rows hash to the same salt, so count them and assign salts round-robin.
    distributed_df = (
        hot_df.filter(F.col("_largest") == table_index)
        .groupBy(*columns, "_salts")
        .agg(F.count("*").alias("_rows"))
        .selectExpr("*", "explode(sequence(0, int(least(_rows, _salts)) - 1)) AS _turn")
        .selectExpr("*", "explode(sequence(_turn, _rows - 1, _salts)) AS _row")
        .selectExpr(
            *columns,
            f"(pmod(hash({', '.join(columns)}), _salts) + _turn) % _salts AS _salt",
            f"true AS _dealt_{table_index}",
        )
    )
    # The input is small relative to the join output, so Spark must not coalesce its partitions.
    return union_all([distributed_df, replicated_df]).repartition(
        _get_shuffle_partitions(table), key, "_salt"
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _is_key_in(key: str, values: Sequence[Any]) -> Column:
    if all(isinstance(value, int) for value in values):
        # Column.isin would make one JVM call per value.
        return F.expr(f"{quoted(key)} IN ({', '.join(map(str, values))})")
    return F.col(key).isin(values)
