"""Read and write typed tables stored in one folder as ``<name>.parquet``."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from creditloom.schemas import (
    APPLICANT_TABLES,
    FILE_SCHEMAS,
    INT,
    OVERDUE,
    TEXT,
    TREE_NODES,
    build_schema,
)
from creditloom.session import run_concurrent_jobs
from creditloom.storage.folders import publish, write_json

Tables = Mapping[str, DataFrame]

# Stored rows also record the train/test split and the delivery number they came from.
STORED_SCHEMAS = {
    **{
        name: build_schema(schema, split=TEXT, delivery=INT)
        for name, schema in FILE_SCHEMAS.items()
    },
    "overdue": OVERDUE,
    "tree_nodes": TREE_NODES,
}


def get_table_path(folder: str, name: str) -> str:
    """Return the Parquet path of the table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a table from ``folder`` with its predefined schema."""
    return spark.read.schema(STORED_SCHEMAS[name]).parquet(get_table_path(folder, name))


def load_tables(
    spark: SparkSession, folder: str, table_names: Iterable[str] = APPLICANT_TABLES
) -> dict[str, DataFrame]:
    """Load tables into a dict keyed by name. Defaults to the four applicant tables."""
    return {name: load_table(spark, folder, name) for name in table_names}


def save_table(df: DataFrame, path: str, **sidecars: object) -> DataFrame:
    """Publish ``df`` as Parquet, with each sidecar as ``_<name>.json``, and read it back."""
    spark = df.sparkSession
    with publish(spark, path) as staging_path:
        df.write.parquet(staging_path)
        for name, document in sidecars.items():
            write_json(spark, f"{staging_path}/_{name}.json", document)
    return spark.read.schema(df.schema).parquet(path)


def write_tables(tables: Tables, folder: str) -> None:
    """Write multiple tables to a new folder concurrently."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrent_jobs(
        spark,
        lambda name: tables[name].write.parquet(get_table_path(folder, name)),
        tables,
    )


def save_tables(tables: Tables, folder: str) -> dict[str, DataFrame]:
    """Publish multiple tables to one folder as an all-or-nothing write, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    with publish(spark, folder) as staging_path:
        write_tables(tables, staging_path)
    return {
        name: spark.read.schema(df.schema).parquet(get_table_path(folder, name))
        for name, df in tables.items()
    }
