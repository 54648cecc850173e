"""DataFrame helpers for unions, projections and size-limited collection."""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from creditloom.functions.columns import quoted, string_array
from creditloom.functions.records import is_floating
from creditloom.schemas import KEY, TIME_COLUMNS
from creditloom.settings import IntSetting


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets, keeping duplicates and recording the source in ``split``."""
    return train.withColumn("split", F.lit("train")).unionByName(
        test.withColumn("split", F.lit("test"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def select_features(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Collection[str] = (),
    key: str = KEY,
) -> DataFrame:
    """Select the key, followed by the ``keep`` columns (default: all) that are not in ``drop``."""
    requested_cols = df.columns if keep is None else keep
    feature_cols = (name for name in requested_cols if name != key and name not in drop)
    return df.selectExpr(*map(quoted, [key, *feature_cols]))


def transform_columns(
    df: DataFrame, columns: Collection[str], template: str
) -> DataFrame:
    """Apply a SQL template to each of ``columns``, with ``{0}`` as the column placeholder."""
    exprs = {
        name: f"{template.format(quoted(name))} AS {quoted(name)}" for name in columns
    }
    return df.selectExpr(*(exprs.get(name, quoted(name)) for name in df.columns))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    float_cols = [field.name for field in df.schema if is_floating(field.dataType)]
    return transform_columns(df, float_cols, "nanvl({0}, NULL)") if float_cols else df


def fill_missing_with_zero(
    df: DataFrame, exclude: Collection[str] = TIME_COLUMNS
) -> DataFrame:
    """Fill numeric nulls with 0, except in the key and ``exclude`` (default: the time columns)."""
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return transform_columns(df, numeric_cols - {KEY, *exclude}, "coalesce({0}, 0)")


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and feature, with a 0-based ``feature_no`` and ``value``.

    Features are identified by index because integers shuffle and sort faster than strings.
    """
    values_sql = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in features)
    return df.selectExpr(
        *keep, f"posexplode(array({values_sql})) AS (feature_no, value)"
    )


def lookup_feature_name(
    features: Sequence[str], index_col: str = "feature_no"
) -> Column:
    """Return the feature name for an index assigned by :func:`unpivot_features`."""
    return string_array(features)[F.col(index_col)]


def build_feature_index(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Return one row per ``feature_no``, so that reports can include features with no data."""
    return spark.range(len(features), numPartitions=1).selectExpr(
        "CAST(id AS INT) AS feature_no"
    )


def collect_bounded(
    df: DataFrame, limit: int | IntSetting, description: str
) -> pd.DataFrame:
    """Collect ``df`` to pandas. Raises instead of truncating if it has more than ``limit`` rows."""
    hint = ""
    if isinstance(limit, IntSetting):
        limit, hint = limit.of(df.sparkSession), f"; raise {limit.name} to allow that"
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"found more than {limit:,} {description}{hint}")
    return table.to_pandas()


def create_small_dataframe(
    spark: SparkSession, pdf: pd.DataFrame, schema: StructType
) -> DataFrame:
    """Convert a small pandas DataFrame, such as model weights, to a Spark DataFrame via Arrow."""
    table = pa.Table.from_pandas(pdf, to_arrow_schema(schema), preserve_index=False)
    return spark.createDataFrame(table, schema)
