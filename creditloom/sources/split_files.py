"""Read the raw input files ``train/<table>_train.txt`` and ``test/<table>_test.txt`` from a folder.

Each path may be a single file or a directory of part files.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from creditloom.functions.columns import quoted
from creditloom.operators.frames import union_all, union_splits
from creditloom.schemas import FILE_SCHEMAS
from creditloom.sources.tables import save_tables
from creditloom.sources.text_records import read_table

# Labels are only known for the training users, so these tables have no test file.
TRAIN_ONLY_TABLES = ("overdue",)


def get_split_path(folder: str, table_name: str, split: str) -> str:
    """Return the path of a table's ``train`` or ``test`` file."""
    return f"{folder}/{split}/{table_name}_{split}.txt"


def read_split_files(
    spark: SparkSession,
    folder: str,
    table_names: Iterable[str] = tuple(FILE_SCHEMAS),
    schemas: Mapping[str, StructType] | None = None,
) -> dict[str, DataFrame]:
    """Read each table's train and test files into one DataFrame with a ``split`` column.

    ``schemas`` overrides the schemas of individual tables, for example to read keys as strings.
    """
    resolved_schemas = FILE_SCHEMAS | dict(schemas or {})

    def read_splits(name: str) -> DataFrame:
        train_df = read_table(
            spark, get_split_path(folder, name, "train"), resolved_schemas[name]
        )
        if name in TRAIN_ONLY_TABLES:
            return train_df.withColumn("split", F.lit("train"))
        test_df = read_table(
            spark, get_split_path(folder, name, "test"), resolved_schemas[name]
        )
        return union_splits(train_df, test_df)

    return {name: read_splits(name) for name in table_names}


def load_split_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    table_names: Iterable[str] = tuple(FILE_SCHEMAS),
    schemas: Mapping[str, StructType] | None = None,
    delivery: int = 1,
) -> DataFrame:
    """Save the raw files as typed tables under ``tables`` and return their column statistics.

    Every row is tagged with the ``delivery`` number. The result has one row per table, split and
    input column, with its row count, null count, minimum and maximum.
    """
    tables = read_split_files(spark, input_dir, table_names, schemas)
    tagged_tables = {
        name: df.withColumn("delivery", F.lit(delivery)) for name, df in tables.items()
    }
    saved_tables = save_tables(tagged_tables, f"{output_dir}/tables")
    return union_all(
        _profile_table(name, df.drop("delivery")) for name, df in saved_tables.items()
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    stats_exprs = []
    for field in df.drop("split").schema:
        column = quoted(field.name)
        numeric_expr = column if isinstance(field.dataType, NumericType) else "NULL"
        stats_exprs.append(
            f"struct('{field.name}' AS column_name,"
            f" count(*) AS row_count, count(*) - count({column}) AS null_count,"
            f" double(min({numeric_expr})) AS min_value, double(max({numeric_expr})) AS max_value)"
        )
    stats_df = df.groupBy("split").agg(
        F.expr(f"array({', '.join(stats_exprs)}) AS columns")
    )
    return stats_df.select(
        F.lit(table_name).alias("table_name"), "split", F.inline("columns")
    )
