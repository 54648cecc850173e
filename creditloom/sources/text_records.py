"""Parse headerless comma-separated text into typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.columns import as_column_names, quoted
from creditloom.functions.records import (
    TABLE_FILE_FORMAT,
    RecordFormat,
    field_in_range_sql,
    field_value_sql,
    is_floating,
)

Paths = str | Sequence[str]


def parse_records(
    records_df: DataFrame,
    schema: StructType,
    record_format: RecordFormat,
    failure: Column | None = None,
) -> DataFrame:
    """Parse ``record_text`` into the schema's columns and add an ``accepted`` flag.

    Empty and NaN fields become null. The parsed columns of a rejected record are undefined.
    If ``failure`` is given, a rejected record fails the job with that error message.
    """
    is_well_formed = F.col("record_text").rlike(record_format.record_pattern(schema))
    value_exprs = []
    checks = ["_fields IS NOT NULL"]
    columns = []
    for index, field in enumerate(schema):
        raw_expr = f"_fields[{index}]"
        value_alias = f"_value_{index}"
        value_exprs.append(
            f"{field_value_sql(raw_expr, field.dataType)} AS {value_alias}"
        )
        checks.append(field_in_range_sql(raw_expr, value_alias, field.dataType))
        cleaned_expr = (
            f"nanvl({value_alias}, NULL)"
            if is_floating(field.dataType)
            else value_alias
        )
        columns.append(F.expr(f"{cleaned_expr} AS {quoted(field.name)}"))

    is_accepted = F.expr(" AND ".join(checks))
    if failure is not None:
        is_accepted = F.when(is_accepted, True).otherwise(F.raise_error(failure))
    fields_df = records_df.withColumn(
        "_fields", F.when(is_well_formed, F.split("record_text", ","))
    )
    # A generator blocks predicate pushdown and column pruning, so each record is parsed once and
    # fully validated.
    parsed_columns = F.inline(
        F.array(F.struct(is_accepted.alias("accepted"), *columns))
    )
    return fields_df.selectExpr("*", *value_exprs).select(
        *records_df.columns, parsed_columns
    )


def read_table(spark: SparkSession, paths: Paths, schema: StructType) -> DataFrame:
    """Read files with one record per line, mapping fields to the schema by position.

    Blank lines are skipped and rows with a null key are kept. A wrong field count or a malformed
    number fails the job, even in a column that the job does not use.
    """
    lines_df = spark.read.text(as_column_names(paths)).filter("trim(value) != ''")
    records_df = lines_df.selectExpr("value AS record_text", "_metadata.file_path")
    error_message = F.format_string(
        "Malformed record in %s: %s", "file_path", "record_text"
    )
    return parse_records(records_df, schema, TABLE_FILE_FORMAT, error_message).select(
        *schema.names
    )
