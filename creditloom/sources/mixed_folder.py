"""Read and validate a folder that contains the text files of all tables.

The file name prefix before the first underscore identifies the source, which determines the schema.
Records are whitespace-delimited, so a line may contain zero or more. For very large inputs, all
files may instead be delivered in chunks, each as a ``file_name=<name>`` directory of part files.
"""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from creditloom.functions.records import (
    MIXED_FOLDER_FORMAT,
    first_invalid_field,
    build_layout_map,
    split_records,
)
from creditloom.operators.frames import union_all
from creditloom.schemas import APPLICANT_TABLES, FILE_SCHEMAS
from creditloom.sources.tables import save_table
from creditloom.sources.text_records import parse_records
from creditloom.storage.folders import count_glob_matches, list_matching_files

log = logging.getLogger(__name__)

Schemas = Mapping[str, StructType]

# Target table for each source that has a schema. Source names are case-sensitive.
SOURCE_TABLES = {
    "user": "user_info",
    "bill": "bill_detail",
    "browse": "browse_history",
    "loan": "loan_time",
    "bank": "bank_detail",
    "overdue": "overdue",
}
SOURCE_SCHEMAS = {
    source: FILE_SCHEMAS[table] for source, table in SOURCE_TABLES.items()
}
APPLICANT_SOURCES = {
    source: schema
    for source, schema in SOURCE_SCHEMAS.items()
    if SOURCE_TABLES[source] in APPLICANT_TABLES
}

# Spark's placeholder for an empty partition value in a directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_tagged_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the folder as one row per record, with the columns described in :func:`tag_records`.

    Logs a warning for any files found by :func:`list_hidden_files`.
    """
    if hidden_files := list_hidden_files(spark, path):
        log.warning(
            "Spark cannot read these files in %s: %s", path, ", ".join(hidden_files)
        )
    lines_df = _scan(
        spark.read.format("text"), "value STRING", path, has_chunked_layout(spark, path)
    )
    return tag_records(lines_df.selectExpr("file_name", "value AS line_text"))


def list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List files Spark skips for starting with ``_`` or ``.``. No such source has a schema."""
    hidden_files = list_matching_files(spark, f"{path}/[_.]*")
    return [
        name
        for name in hidden_files
        if name != "_SUCCESS" and not name.endswith(".crc")
    ]


def has_chunked_layout(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains directories of part files instead of whole files."""
    chunked_count = count_glob_matches(spark, f"{path}/file_name=*")
    if chunked_count and chunked_count < count_glob_matches(spark, f"{path}/[!_.]*"):
        raise ValueError(f"{path} holds both whole files and files in pieces")
    return chunked_count > 0


def stream_lines(reader: DataStreamReader, path: str) -> DataFrame:
    """Stream the lines of incoming files as ``file_name`` and ``line_text``.

    A stream cannot detect the layout in advance, so chunks are identified by each file's path.
    """
    partition_value = F.regexp_extract(
        "_metadata.file_path", r"/file_name=([^/]+)/[^/]+$", 1
    )
    # The name is percent-encoded twice: once as a partition value and again as part of a URI.
    chunked_name = F.when(partition_value == _HIVE_DEFAULT_PARTITION, "").otherwise(
        _percent_decode(_percent_decode(partition_value))
    )
    file_name = F.when(
        partition_value == "", _percent_decode(F.col("_metadata.file_name"))
    ).otherwise(chunked_name)
    lines_df = reader.option("recursiveFileLookup", True).text(path)
    return lines_df.select(
        file_name.alias("file_name"), F.col("value").alias("line_text")
    )


def tag_records(lines_df: DataFrame) -> DataFrame:
    """Split lines into records without validating them.

    Each record has ``file_name``, ``source`` and ``record_text``. ``user_key`` is the text before
    the first comma and ``payload`` is the text after it, or null if there is no comma.
    """
    record_text = F.explode(split_records(F.col("line_text"))).alias("record_text")
    records_df = lines_df.select(
        "file_name", _source_from_file_name(), record_text
    ).filter("record_text != ''")
    parts = F.split("record_text", ",", 2)
    return records_df.withColumns(
        {"user_key": F.get(parts, 0), "payload": F.get(parts, 1)}
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files with their source, size and modification time, without reading their content."""
    schema_ddl = "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
    files_df = _scan(
        spark.read.format("binaryFile"),
        schema_ddl,
        path,
        has_chunked_layout(spark, path),
    )
    return files_df.select(
        "file_name", _source_from_file_name(), "path", "length", "modificationTime"
    )


def fingerprint(spark: SparkSession, path: str) -> dict[str, int | None]:
    """Return a file count and metadata hash for detecting added, removed or modified files."""
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    files_df = list_files(spark, path)
    return (
        files_df.agg(F.count("*").alias("files"), digest.alias("digest"))
        .first()
        .asDict()
    )


def exclude_sources(tagged_df: DataFrame, sources: Collection[str]) -> DataFrame:
    """Filter out records from the given sources. Spark prunes their files without opening them."""
    return tagged_df.filter(~F.col("source").isin(list(sources)))


def validate_records(
    tagged_df: DataFrame, schemas: Schemas = APPLICANT_SOURCES, strict: bool = False
) -> DataFrame:
    """Validate and parse the records of the sources in ``schemas``. Other files are not opened.

    The result has an ``accepted`` flag and the columns of all these sources, so one pass can serve
    both :func:`get_accepted_tables` and :func:`get_rejected_records`. If ``strict`` is set, a
    malformed record fails the job instead.
    """
    records_df = tagged_df.select("file_name", "source", "record_text")
    error_message = F.format_string(
        "Malformed record in %s: %s", "file_name", "record_text"
    )
    return union_all(
        parse_records(
            records_df.filter(F.col("source") == source).withColumn(
                "source", F.lit(source)
            ),
            schema,
            MIXED_FOLDER_FORMAT,
            failure=error_message if strict else None,
        )
        for source, schema in schemas.items()
    )


def get_accepted_tables(
    validated_df: DataFrame, schemas: Schemas = APPLICANT_SOURCES
) -> dict[str, DataFrame]:
    """Return the records accepted by :func:`validate_records` as one typed table per source."""
    accepted_df = validated_df.filter("accepted")
    return {
        SOURCE_TABLES[source]: accepted_df.filter(F.col("source") == source).selectExpr(
            *schema.names
        )
        for source, schema in schemas.items()
    }


def get_rejected_records(
    validated_df: DataFrame, schemas: Schemas = APPLICANT_SOURCES
) -> DataFrame:
    """Return the records rejected by :func:`validate_records` with the first matching ``reason``.

    When the reason is ``bad_value``, ``bad_column`` names the first invalid column.
    """
    rejected_df = validated_df.filter("NOT accepted").withColumns(
        {
            "fields": F.split("record_text", ","),
            "layout": build_layout_map(schemas)[F.col("source")],
        }
    )
    invalid_position = first_invalid_field(
        "fields", "layout", schemas, MIXED_FOLDER_FORMAT
    )
    with_position_df = rejected_df.withColumn("place", invalid_position)
    reason_sql = """
        CASE WHEN size(fields) != size(layout) THEN 'field_count'
             WHEN fields[0] = '' THEN 'empty_key'
             WHEN place = 1 THEN 'bad_key'
             ELSE 'bad_value' END AS reason
    """
    bad_column_sql = (
        "if(reason = 'bad_value', layout[place - 1].name, NULL) AS bad_column"
    )
    return with_position_df.selectExpr(
        "file_name", "record_text", reason_sql, bad_column_sql
    )


def split_by_source(
    tagged_df: DataFrame, schemas: Schemas = APPLICANT_SOURCES
) -> dict[str, DataFrame]:
    """Return one typed table per source in ``schemas``. A malformed record fails the job."""
    return get_accepted_tables(
        validate_records(tagged_df, schemas, strict=True), schemas
    )


def validate_folder(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Validate every source that has a schema and save rejected records under ``quarantine``."""
    validated_df = validate_records(
        read_tagged_records(spark, input_dir), SOURCE_SCHEMAS, strict
    )
    return save_table(
        get_rejected_records(validated_df, SOURCE_SCHEMAS), f"{output_dir}/quarantine"
    )


def _source_from_file_name() -> Column:
    return F.substring_index("file_name", "_", 1).alias("source")


def _scan(
    reader: DataFrameReader, schema_ddl: str, path: str, is_chunked: bool
) -> DataFrame:
    """Load the columns in ``schema_ddl`` plus a ``file_name`` column that supports file pruning."""
    if is_chunked:
        chunk_reader = reader.option("recursiveFileLookup", False).schema(
            f"{schema_ddl}, file_name STRING"
        )
        return chunk_reader.load(path).fillna("", "file_name")
    files_df = reader.option("recursiveFileLookup", True).load(path)
    return files_df.withColumn(
        "file_name", _percent_decode(F.col("_metadata.file_name"))
    )


def _percent_decode(name: Column) -> Column:
    """Decode a percent-encoded name reported by Spark."""
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)
