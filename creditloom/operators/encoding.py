"""One-hot encoding of categorical columns and feature vector assembly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import quoted
from creditloom.functions.inputs import (
    MissingPolicy,
    indicator_name,
    build_input_array,
    build_input_sql,
)
from creditloom.operators.frames import collect_bounded, lookup_feature_name
from creditloom.operators.ordering import with_row_number
from creditloom.settings import MAX_LEVELS

Levels = Mapping[str, Sequence[int]]


def count_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count ``users`` per categorical column and non-null ``level_code``."""
    cols_sql = ", ".join(map(quoted, cols))
    return (
        df.selectExpr(f"posexplode(array({cols_sql})) AS (column_no, level_code)")
        .filter("level_code IS NOT NULL")
        .groupBy("column_no", "level_code")
        .agg(F.count("*").alias("users"))
        .withColumn("column_name", lookup_feature_name(cols, "column_no"))
    )


def category_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the observed levels with the name and 1-based position of each indicator column."""
    numbered = with_row_number(count_levels(df, cols), ["column_no", "level_code"])
    return numbered.selectExpr(
        "column_name",
        "level_code",
        "concat(column_name, '#', level_code) AS indicator",
        "CAST(row_no AS INT) AS indicator_no",
        "users",
    )


def collect_category_levels(
    levels_df: DataFrame, cols: Sequence[str]
) -> dict[str, list[int]]:
    """Collect ``column_name`` and ``level_code`` rows into a sorted list of levels per column."""
    pdf = collect_bounded(
        levels_df.select("column_name", "level_code"), MAX_LEVELS, "category levels"
    )
    return {
        name: sorted(pdf.level_code[pdf.column_name == name].tolist()) for name in cols
    }


def fit_category_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[int]]:
    """Return the sorted distinct levels of each categorical column."""
    return collect_category_levels(count_levels(df, cols), cols)


def get_indicator_names(levels: Levels) -> list[str]:
    """Return the indicator column names for ``levels``, in order."""
    return [
        indicator_name(column, level)
        for column, codes in levels.items()
        for level in codes
    ]


def one_hot_encode(
    df: DataFrame, cols: Sequence[str], levels: Levels | None = None
) -> DataFrame:
    """Replace each categorical column with one 0/1 column per level, appended at the end.

    No level is dropped. Null codes and codes not in ``levels`` are encoded as all zeros.
    If ``levels`` is omitted, the levels are fitted on ``df``.
    """
    levels = (
        fit_category_levels(df, cols)
        if levels is None
        else {name: levels[name] for name in cols}
    )
    passthrough_cols = (quoted(name) for name in df.columns if name not in cols)
    indicator_exprs = (
        f"{build_input_sql(name, cols)} AS {quoted(name)}"
        for name in get_indicator_names(levels)
    )
    return df.selectExpr(*passthrough_cols, *indicator_exprs)


def one_hot_encode_long(df: DataFrame, key: str, levels: Levels) -> DataFrame:
    """One-hot encode in long format: one row per key and ``indicator``, with ``is_set`` 0 or 1.

    ``unseen`` flags all rows of a column whose code is not in ``levels``, which distinguishes a
    level not seen in training from a null code.
    """
    struct_exprs = (
        f"('{name}' AS name, {quoted(name)} AS code,"
        f" CAST(array({', '.join(map(str, codes))}) AS ARRAY<INT>) AS levels)"
        for name, codes in levels.items()
    )
    per_column = df.selectExpr(quoted(key), f"inline(array({', '.join(struct_exprs)}))")
    return per_column.selectExpr("*", "explode(levels) AS level").selectExpr(
        quoted(key),
        "concat(name, '#', level) AS indicator",
        "int(code <=> level) AS is_set",
        "coalesce(NOT array_contains(levels, code), false) AS unseen",
    )


def assemble_features(
    df: DataFrame,
    cols: Sequence[str],
    missing: MissingPolicy,
    output_col: str = "inputs",
) -> DataFrame:
    """Assemble the features in ``cols``, in order, into one array column of doubles.

    Tree models use ``missing="keep"``, which encodes missing values as NaN. Models that cannot
    handle them use ``"fill"``, which imputes 0, and include flags such as ``f3_missing`` as inputs.
    """
    return df.withColumn(output_col, build_input_array(cols, df.columns, missing))
