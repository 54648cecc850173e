"""Sort-based exact deduplication with full-text comparison."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.llm.corpus import select_id_and_text, materialize, collapse_whitespace

# Truncate range bounds to this many bytes to keep their sample small regardless of text length.
SPLITTER_BYTES = 64

_RUNS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "run_id": pa.int64(),
        "border_content": pa.binary(),
    }
)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows whose texts are identical after collapsing ASCII whitespace.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row. ``keep_id`` is the
    minimum id in the row's group, and ``kept`` is true when it equals the row's own id.

    The normalised bytes are range-partitioned on sampled bounds and externally sorted, and each
    row's full text is compared with the previous row's. Texts with the same prefix are partitioned
    by digest and then id, so a large group spreads across partitions instead of causing skew. Runs
    that cross partition boundaries are then merged, again by full-text comparison.

    Null text is treated as empty. Repeated rows each count towards ``group_size`` and get the same
    result. Null ids sort last, so such a row is kept only if every id in its group is null.
    """
    content = collapse_whitespace(F.col("text")).cast("binary")
    hashed_df = (
        select_id_and_text(docs)
        .select("doc_id", content.alias("content"))
        .withColumn("digest", F.unhex(F.sha2("content", 256)))
    )
    prefix = F.substring("content", 1, SPLITTER_BYTES)
    id_order = F.asc_nulls_last("doc_id")
    sorted_df = hashed_df.repartitionByRange(
        prefix, "digest", id_order
    ).sortWithinPartitions(prefix, "digest", "content", id_order)
    runs_df = materialize(
        sorted_df.mapInArrow(_assign_run_ids, from_arrow_schema(_RUNS_SCHEMA))
    )

    run_key = F.struct("digest", "run_id").alias("run")
    doc_runs = runs_df.where(F.col("border_content").isNull()).select("doc_id", run_key)
    boundary_runs = runs_df.where(F.col("border_content").isNotNull()).select(
        "border_content", run_key
    )
    joined = doc_runs.join(
        _build_duplicate_groups(doc_runs, boundary_runs), "run", "left"
    )
    keep_id = F.coalesce("keep_id", "run.run_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("run.digest")).alias("text_sha256"),
    )


def _build_duplicate_groups(doc_runs: DataFrame, boundary_runs: DataFrame) -> DataFrame:
    """Return ``run, keep_id, group_size`` for multi-row runs and runs at partition boundaries."""
    first_ids = boundary_runs.groupBy("border_content").agg(
        F.min("run.run_id").alias("first_id")
    )
    merged_boundaries = boundary_runs.join(first_ids, "border_content").select(
        "run", "first_id"
    )
    runs = (
        doc_runs.select("run", F.lit(1).alias("n"))
        .unionByName(merged_boundaries, allowMissingColumns=True)
        .groupBy("run")
        .agg(F.sum("n").alias("n"), F.min("first_id").alias("first_id"))
        .where((F.col("n") > 1) | F.col("first_id").isNotNull())
        .select("run", "n", F.coalesce("first_id", "run.run_id").alias("keep_id"))
    )
    # The window stays small because a group has at most one run per range partition.
    group_window = Window.partitionBy("run.digest", "keep_id")
    return runs.select(
        "run", "keep_id", F.sum("n").over(group_window).alias("group_size")
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each row of a sorted partition with the first id in its run of identical texts.

    The first and last runs may extend into adjacent partitions, so each is also emitted as an
    extra row with its text in ``border_content``.
    """
    first_run = current_run = None
    for batch in batches:
        run_ids = []
        for row_idx, doc_id in enumerate(batch["doc_id"].to_pylist()):
            content = batch["content"][row_idx].as_py()
            if current_run is None or content != current_run["border_content"]:
                digest = batch["digest"][row_idx].as_py()
                current_run = {
                    "digest": digest,
                    "run_id": doc_id,
                    "border_content": content,
                }
                first_run = first_run or current_run
            run_ids.append(current_run["run_id"])
        null_content = pa.nulls(len(batch), pa.binary())
        yield pa.record_batch(
            [batch["doc_id"], batch["digest"], run_ids, null_content],
            schema=_RUNS_SCHEMA,
        )
    if first_run:
        yield pa.RecordBatch.from_pylist(
            [first_run] if first_run is current_run else [first_run, current_run],
            _RUNS_SCHEMA,
        )
