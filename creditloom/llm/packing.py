"""Pack tokenized documents into training sequences of a fixed capacity."""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.functions.columns import quoted
from creditloom.llm.arrays import binary_array, iter_document_blocks, concat_ranges
from creditloom.llm.corpus import (
    select_id_and_text,
    materialize,
    get_shuffle_partitions,
)
from creditloom.llm.packing_plan import PackingPattern, plan_sequences
from creditloom.llm.word_tokenizer import TOKENIZER_BLOCK_BYTES, WordTokenizer

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents that exceed ``capacity``.

    Returns ``doc_id, piece, start, length, ids``. ``start`` is the piece's token offset within the
    document, and ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text yields
    one piece containing only ``end_id``. Duplicate rows and rows with a null id are kept.
    """
    if capacity < 1:
        raise ValueError("a sequence has to hold at least one token")
    tokenize_partition = partial(
        _tokenize_and_split, WordTokenizer(tokenizer_path), capacity, end_id
    )
    return select_id_and_text(docs).mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Only the length
    histogram is collected to the driver. :func:`plan_sequences` turns it into a slot table whose
    size depends only on the capacity, and each piece is joined to its slot by its rank among pieces
    of the same length. Ranks are ordered by row hash, which also shuffles the documents; duplicate
    rows get separate slots. Raises ``ValueError`` if a ``length`` is null or not in 1..``capacity``.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = _build_length_histogram(pieces, capacity)
    ranked_df = _rank_within_length(pieces, histogram)
    slots_df = F.broadcast(_build_slot_table(spark, plan_sequences(histogram)))
    rank = F.col("rank")
    assigned_df = ranked_df.join(slots_df, "length").filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``sequence_id, n_tokens, doc_ids, offsets, ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def _tokenize_and_split(
    tokenizer: WordTokenizer,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_document_blocks(batches, TOKENIZER_BLOCK_BYTES):
        ids, offsets = tokenizer.encode(block["text"].to_pylist())
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(block)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        bounds = np.append(offsets[doc_indices] + piece_indices * capacity, len(ids))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(bounds),
                "ids": binary_array(ids, bounds),
            }
        )


def _build_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    counts = pieces.groupBy(length.alias("length")).count().toArrow()
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[counts["length"].to_numpy()] = counts["count"].to_numpy()
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]:,} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank pieces within each length from 0, returning ``row, length, rank``.

    Frequent lengths are salted to avoid skew, and each salt gets a consecutive range of ranks. The
    salt count is at most one per length plus four per shuffle partition, which bounds the size of
    both broadcast tables.
    """
    spark = pieces.sparkSession
    lengths = np.flatnonzero(histogram)
    token_counts = histogram[lengths] * lengths
    salt_counts = np.ceil(
        token_counts / max(token_counts.sum(), 1) * 4 * get_shuffle_partitions(spark)
    )
    salts_df = spark.createDataFrame(
        pa.table({"length": lengths, "salts": salt_counts.astype(np.int64)})
    )

    hashable_cols = [
        quoted(name) for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    salted_df = (
        pieces.select(
            F.struct("*").alias("row"),
            "length",
            F.xxhash64(*hashable_cols).alias("draw"),
        )
        .join(F.broadcast(salts_df), "length")
        .select("row", "length", "draw", F.pmod("draw", "salts").alias("salt"))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    rank_offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", (running_count - F.col("count")).alias("first"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("draw")
    )
    numbered_df = salted_df.withColumn("number", row_number).join(
        F.broadcast(rank_offsets_df), ["length", "salt"]
    )
    return numbered_df.selectExpr("row", "length", "first + number - 1 AS rank")


def _build_slot_table(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build one row per (pattern, length) with its rank range, first sequence and first offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.sequences
            slots.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += pattern.sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS))
