"""DataFrame utilities shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.functions.columns import quoted
from creditloom.storage.scratch import releasing_shuffles, create_scratch_folder

# Target source text size per bucket when shuffling hashes: about a million words.
BUCKET_TEXT_BYTES = 6 * 2**20

_TASKS_PER_PARTITION = 4
_SAMPLE_HASH_RANGE = 2**62


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # Nearly every run is a single space, so the pattern skips those to avoid no-op replacements.
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and the sanitized ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_id_and_text` and drop null ids, which cannot be ordered or referenced."""
    return select_id_and_text(docs).filter(F.col("doc_id").isNotNull())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``, plus all rows with a null id.

    Checks for duplicate ids first, to avoid shuffling the text when there are none.
    """
    has_id = F.col("doc_id").isNotNull()
    if (
        docs.filter(has_id)
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return docs
    window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.to_json("row")
    )
    row_structs = docs.filter(has_id).select(F.struct("*").alias("row"))
    deduplicated = row_structs.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") == 1
    )
    return deduplicated.select("row.*").union(docs.filter(~has_id))


def left_join_on_doc_id(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations`` on ``doc_id``, replacing existing columns of the same name."""
    annotation_cols = [name for name in annotations.columns if name != "doc_id"]
    base_df = docs.drop(*annotation_cols)
    # A shuffle hash join holds only the annotations in memory and streams the text without a sort.
    joined = base_df.join(annotations.hint("shuffle_hash"), "doc_id", "left")
    return joined.select(*map(quoted, base_df.columns), *annotation_cols)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_bucket_count(
    texts: DataFrame, bucket_bytes: int = BUCKET_TEXT_BYTES
) -> int:
    """Return the bucket count for ``bucket_bytes`` of text each, at least the default parallelism."""
    total_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(total_bytes / bucket_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group by ``bucket``, assigning buckets to partitions round-robin to balance the load."""
    num_tasks = min(
        num_buckets, _TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    return df.repartitionById(num_tasks, "bucket").groupBy("bucket")


def hash_sample(df: DataFrame, key: str, expected_rows: int) -> DataFrame:
    """Sample about ``expected_rows`` rows by the hash of ``key``, or all rows if there are fewer."""
    total_rows = df.count()
    if total_rows <= expected_rows:
        return df
    return df.filter(_draw(key) < _SAMPLE_HASH_RANGE * expected_rows // total_rows)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``key`` hashes."""
    oversample_size = max_rows + 6 * math.isqrt(max_rows) + 20
    return hash_sample(df, key, oversample_size).orderBy(_draw(key)).limit(max_rows)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for at most ``max_rows`` labelled documents.

    Labels with a null id or a value other than 0 or 1 are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled_labels = materialize(bounded_sample(doc_labels, "doc_id", max_rows))
    return deduplicate_by_id(select_texts_with_id(docs)).join(
        F.broadcast(sampled_labels), "doc_id"
    )


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage, release its shuffle files, and read it back.

    This truncates the lineage, so downstream stages neither recompute ``df`` after executor loss
    nor compete with its shuffle files for disk space. Pass an empty scratch folder as ``folder``
    if the result must outlive the current scratch scope.
    """
    spark = df.sparkSession
    folder = folder or create_scratch_folder(spark)
    with releasing_shuffles(spark):
        writer = df.write.option("parquet.block.size", 32 * 2**20)
        writer.parquet(folder, mode="append", compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


def _draw(key: str) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_SAMPLE_HASH_RANGE))
