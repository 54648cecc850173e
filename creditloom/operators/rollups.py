"""Aggregate event logs to one row per user.

Every rollup supports partial aggregation before the shuffle, so even a skewed user with a third of
a log's rows shuffles only one row per input partition. Rows with a null user key are dropped.
``key`` may list additional grouping columns after the user key.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import null_if_unknown_time, as_column_names, quoted
from creditloom.operators.frames import (
    fill_missing_with_zero,
    nan_to_null,
    transform_columns,
    union_all,
)
from creditloom.schemas import (
    BILL_COLUMNS,
    BILL_TIME,
    BILL_VALUES,
    BROWSE_VALUES,
    KEY,
    TRADE_TYPES,
)

Key = str | Sequence[str]


def aggregate_by_key(df: DataFrame, key: Key, /, **aggregates: str) -> DataFrame:
    """Group by ``key`` and compute the named SQL aggregates, treating NaN as null."""
    keys = as_column_names(key)
    agg_exprs = (F.expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items())
    return (
        nan_to_null(df)
        .filter(f"{quoted(keys[0])} IS NOT NULL")
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def build_aggregate_exprs(columns: Iterable[str], template: str) -> dict[str, str]:
    """Build per-column SQL for :func:`aggregate_by_key`, with ``{0}`` as the column placeholder."""
    return {name: template.format(quoted(name)) for name in columns}


def rollup_sum(
    df: DataFrame, key: Key, cols: Sequence[str], where: str = "true"
) -> DataFrame:
    """Compute the 64-bit sum of each column per key, treating null as 0.

    Only rows matching the SQL predicate ``where`` are summed; a key with no matches gets nulls.
    """
    return aggregate_by_key(
        df,
        key,
        **build_aggregate_exprs(
            cols, f"sum(coalesce({{0}}, 0)) FILTER (WHERE {where})"
        ),
    )


def rollup_max(
    df: DataFrame, key: Key, cols: Sequence[str], where: str = "true"
) -> DataFrame:
    """Compute the maximum of each column per key, or null if the column has no values.

    Columns are aggregated independently, so a result may combine values from several rows. Only
    rows matching the SQL predicate ``where`` are considered; a key with no matches gets nulls.
    """
    # Adding 0 normalizes -0.0 to 0.0; otherwise the result would depend on row order.
    return aggregate_by_key(
        df, key, **build_aggregate_exprs(cols, f"max({{0}}) FILTER (WHERE {where}) + 0")
    )


def aggregate_floored_max(
    df: DataFrame, key: Key, cols: Sequence[str], floor: int = 0
) -> DataFrame:
    """Compute each column's maximum per key, replacing nulls and lower values with ``floor``."""
    return _clip_lower(rollup_max(df, key, cols), cols, floor)


def get_latest_valid_time(df: DataFrame, key: Key, col: str) -> DataFrame:
    """Return the latest positive time code per key, or null if all of its times are unknown."""
    return rollup_max(df, key, [col]).withColumn(col, null_if_unknown_time(col))


def aggregate_mean(df: DataFrame, keys: Key, cols: Sequence[str]) -> DataFrame:
    """Compute the mean of each column per key, ignoring nulls."""
    return aggregate_by_key(df, keys, **build_aggregate_exprs(cols, "avg({0})"))


def aggregate_counts(
    df: DataFrame, key: str, rows: str, /, **distinct: str
) -> DataFrame:
    """Compute a row count named ``rows`` and exact counts of ``distinct`` codes for each key.

    ``distinct`` maps output names to columns of integer codes. Codes are first packed into a bitmap
    of 64-bit words, one bit per code. This shuffles a few words per key, whereas
    ``count(DISTINCT ...)`` would shuffle every code.
    """
    cols_sql = ", ".join(map(quoted, distinct.values()))
    codes = df.selectExpr(
        quoted(key), f"posexplode(array({cols_sql})) AS (column_no, code)"
    )
    bitmaps = aggregate_by_key(
        codes.selectExpr("*", "shiftright(code, 6) AS word_no"),
        [key, "column_no", "word_no"],
        n="count(*)",
        bits="bit_or(shiftleft(1L, int(code & 63)))",
    )
    count_exprs = {
        name: f"coalesce(sum(bit_count(bits)) FILTER (WHERE column_no = {column_no}), 0)"
        for column_no, name in enumerate(distinct)
    }
    return aggregate_by_key(
        bitmaps, key, **{rows: "sum(n) FILTER (WHERE column_no = 0)"}, **count_exprs
    )


def max_row_sql(cols: Sequence[str]) -> str:
    """Return SQL for the maximum row, comparing ``cols`` lexicographically with nulls lowest."""
    return f"max(struct({', '.join(map(quoted, cols))}))"


def deduplicate_by_max_row(df: DataFrame, key: Key, cols: Sequence[str]) -> DataFrame:
    """Keep the maximum row per key, comparing ``cols`` as a struct, regardless of input order."""
    return aggregate_by_key(df, key, winner=max_row_sql(cols)).select(
        *as_column_names(key), "winner.*"
    )


def merge_aggregates(dfs: Iterable[DataFrame], key: Key = KEY) -> DataFrame:
    """Full outer join DataFrames that have one row per key and no other columns in common.

    Implemented as a union followed by one aggregation. Chained outer joins would shuffle at every
    step, whereas this reuses the existing partitioning of the aggregated inputs.
    """
    unioned = union_all(dfs)
    value_cols = [name for name in unioned.columns if name not in as_column_names(key)]
    return unioned.groupBy(*as_column_names(key)).agg(
        *(F.expr(f"max({quoted(name)}) AS {quoted(name)}") for name in value_cols)
    )


def floor_bill_maxima(maxima: DataFrame) -> DataFrame:
    """Floor bill maxima at 0, as in :func:`aggregate_floored_max`, and null out unknown times."""
    return _clip_lower(maxima, BILL_VALUES, 0).withColumn(
        BILL_TIME, null_if_unknown_time(BILL_TIME)
    )


def build_user_summaries(tables: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Build a zero-filled bill and browsing summary for every applicant, even with no activity.

    ``profile_records`` and ``loan_records`` count the applicant's rows in ``user_info`` and
    ``loan_time``.
    """
    summaries = merge_aggregates(
        [
            rollup_max(tables["bill_detail"], key, BILL_COLUMNS),
            rollup_sum(tables["browse_history"], key, BROWSE_VALUES),
            aggregate_by_key(tables["user_info"], key, profile_records="count(*)"),
            aggregate_by_key(tables["loan_time"], key, loan_records="count(*)"),
        ],
        key,
    )
    return fill_missing_with_zero(floor_bill_maxima(summaries))


def pivot_bank_means(means: DataFrame, key: str = KEY) -> DataFrame:
    """Pivot the means per user and trade type into income, outcome, income_tm and outcome_tm.

    Other trade types are ignored. A user with no rows of a trade type gets nulls for that type.
    """
    return aggregate_by_trade_type(means, "max", key)


def aggregate_by_trade_type(df: DataFrame, agg_func: str, key: str = KEY) -> DataFrame:
    """Aggregate amounts and times per user and trade type with the SQL function ``agg_func``.

    The output has the same columns as :func:`pivot_bank_means`.
    """
    agg_exprs = {
        f"{name}{suffix}": f"{agg_func}({measure}) FILTER (WHERE trade_type = {code})"
        for suffix, measure in (("", "trade_amount"), ("_tm", "tm_encode"))
        for name, code in TRADE_TYPES.items()
    }
    return aggregate_by_key(
        df.filter(F.col("trade_type").isin(*TRADE_TYPES.values())), key, **agg_exprs
    )


def _clip_lower(df: DataFrame, cols: Sequence[str], floor: int) -> DataFrame:
    return transform_columns(df, cols, f"if({{0}} > {floor}, {{0}}, {floor})")
