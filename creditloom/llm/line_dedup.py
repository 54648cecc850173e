"""Line-level deduplication: remove lines that already appear in an earlier document."""

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    binary_array,
    iter_document_blocks,
    flatten_bytes,
    find_run_starts,
)
from creditloom.llm.corpus import (
    left_join_on_doc_id,
    hash_sample,
    select_texts_with_id,
    deduplicate_by_id,
    get_shuffle_partitions,
    sanitize_text,
)
from creditloom.llm.parcels import decode_varints, encode_varints

MIN_KEY_CHARS = 10
SAMPLES_PER_RANGE = 50

# Composite sort key, encoded so that bytewise order matches (hash, doc_id) order.
_SORT_KEY = np.dtype([("hash", "S16"), ("doc_id", ">u8")])
_LINES = "hash binary, doc_id long, line_no long, range int, seen_before boolean"


def dedup_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Remove the duplicate lines identified by :func:`build_keep_bitmaps` from ``text``.

    Adds ``n_lines`` (before removal), ``n_dropped`` and ``keep_bitmap``. Null or empty text counts
    as one empty line, and the text becomes empty if all its lines are removed. For duplicate ids,
    the row whose text sorts last is used. Rows with a null id keep all their lines.
    """
    docs = deduplicate_by_id(docs)
    docs_with_bitmaps = left_join_on_doc_id(docs, build_keep_bitmaps(docs, min_chars))
    bitmap = F.coalesce("keep_bitmap", F.lit(b""))
    # Send text to the Python UDF only when it has lines to remove.
    affected_text = F.when(F.col("keep_bitmap").isNotNull(), sanitize_text())
    filtered = F.arrow_udf(_apply_bitmaps, "text string, n_dropped long")(
        affected_text, bitmap
    )
    return docs_with_bitmaps.withColumns(
        {
            "text": F.coalesce(filtered["text"], sanitize_text()),
            "n_lines": F.size(F.split(sanitize_text(), "\n")).cast("long"),
            "n_dropped": filtered["n_dropped"],
            "keep_bitmap": bitmap,
        }
    )


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return ``doc_id, keep_bitmap`` for each document with lines to remove. Ids must be unique.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines
    whose key has at least ``min_chars`` characters are kept only in the first document with that
    key, including any repeats within that document. Use :func:`decode_bitmap` to read a bitmap.

    No text is shuffled. The 128-bit key hashes are range-partitioned by hash and document id, which
    spreads hot keys across partitions, then sorted by hash, document id and line number. A single
    pass over each partition therefore sees a key's first occurrence before its duplicates.
    """
    texts = select_texts_with_id(docs)
    splitters = _sample_range_bounds(texts, min_chars)
    hashed_lines = texts.mapInArrow(partial(_hash_lines, min_chars, splitters), _LINES)
    duplicate_lines = (
        hashed_lines.repartitionById(len(splitters) + 1, "range")
        .sortWithinPartitions("hash", "doc_id", "line_no")
        .mapInArrow(_find_duplicate_lines, "doc_id long, line_no long")
    )
    duplicates_by_doc = duplicate_lines.groupBy("doc_id").agg(
        F.collect_list("line_no").alias("lines")
    )
    bitmap = F.arrow_udf(_encode_bitmaps, "binary")(F.sort_array("lines"))
    return duplicates_by_doc.select("doc_id", bitmap.alias("keep_bitmap"))


def decode_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a bitmap into a boolean mask of the lines to keep.

    The bitmap is run-length encoded as LEB128 integers that alternate between counts of kept and
    dropped lines. Lines after the last run are kept, so an empty bitmap keeps every line.
    """
    run_lengths = decode_varints(np.frombuffer(bitmap, np.uint8)).astype(np.int64)
    return np.repeat(
        np.arange(len(run_lengths) + 1) % 2 == 0,
        np.append(run_lengths, n_lines - run_lengths.sum()),
    )


def _sample_range_bounds(texts: DataFrame, min_chars: int) -> np.ndarray:
    """Sample sort keys from actual lines to use as bounds for balanced range partitions."""
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    sample_size = SAMPLES_PER_RANGE * num_partitions
    sample = (
        hash_sample(texts, "doc_id", sample_size)
        .mapInArrow(partial(_hash_lines, min_chars, np.empty(0, "S24")), _LINES)
        .orderBy(F.xxhash64("doc_id", "line_no"))
        .limit(sample_size)
        .toArrow()
    )
    keys = np.sort(
        _build_sort_keys(_get_line_hashes(sample), sample["doc_id"].to_numpy())
    )
    step = max(SAMPLES_PER_RANGE, len(keys) // num_partitions)
    return np.unique(keys[step::step])


def _hash_lines(
    min_chars: int, splitters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each line whose key has at least ``min_chars`` characters and assign its range partition.

    ``splitters`` are inclusive upper bounds. A key that starts in an earlier partition has the same
    hash as the preceding splitter. That splitter is an actual line from an earlier document, so
    ``seen_before`` can be set without coordination between partitions.
    """
    lower_bound_hashes = np.append(
        np.zeros(1, "S16"), splitters.view(_SORT_KEY)["hash"]
    )
    for block in iter_document_blocks(batches):
        digests, row_indices, line_nos = [], [], []
        for row_idx, text in enumerate(block["text"].cast(pa.binary()).to_pylist()):
            for line_no, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
                if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                    digests.append(xxhash.xxh3_128_digest(key))
                    row_indices.append(row_idx)
                    line_nos.append(line_no)
        if digests:
            hashes = np.frombuffer(b"".join(digests), "S16")
            doc_ids = block["doc_id"].to_numpy()[row_indices]
            partition_ids = np.searchsorted(
                splitters, _build_sort_keys(hashes, doc_ids)
            )
            yield pa.record_batch(
                {
                    "hash": binary_array(hashes, np.arange(len(hashes) + 1)),
                    "doc_id": doc_ids,
                    "line_no": line_nos,
                    "range": partition_ids.astype(np.int32),
                    "seen_before": (partition_ids > 0)
                    & (lower_bound_hashes[partition_ids] == hashes),
                }
            )


def _find_duplicate_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of a sorted partition whose key appears in an earlier document."""
    prev_hash = prev_first_doc_id = None
    for batch in filter(len, batches):
        hashes = _get_line_hashes(batch)
        doc_ids = batch["doc_id"].to_numpy()
        run_starts = find_run_starts(hashes)
        first_doc_ids = doc_ids[run_starts]
        if hashes[0] == prev_hash:
            first_doc_ids[0] = prev_first_doc_id
        prev_hash = hashes[-1]
        prev_first_doc_id = first_doc_ids[-1]
        is_duplicate = doc_ids != np.repeat(
            first_doc_ids, np.diff(run_starts, append=len(batch))
        )
        is_duplicate |= batch["seen_before"].to_numpy(zero_copy_only=False)
        yield batch.select(["doc_id", "line_no"]).filter(is_duplicate)


def _encode_bitmaps(dropped_lines: pa.Array) -> pa.Array:
    """Run-length encode lists of dropped line numbers. Each list must be ascending and non-empty."""
    line_nos = dropped_lines.flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(dropped_lines)), dropped_lines.value_lengths().to_numpy()
    )
    run_starts = find_run_starts(row_indices, line_nos - np.arange(len(line_nos)))
    drop_lengths = np.diff(run_starts, append=len(line_nos))
    first_runs = find_run_starts(row_indices[run_starts])
    previous_ends = np.roll(line_nos[run_starts] + drop_lengths, 1)
    previous_ends[first_runs] = 0
    run_lengths = np.column_stack([line_nos[run_starts] - previous_ends, drop_lengths])
    data, offsets = encode_varints(run_lengths.ravel().astype(np.uint64))
    return binary_array(data, offsets[2 * np.append(first_runs, len(run_starts))])


def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    filtered_texts = [None] * len(texts)
    drop_counts = np.zeros(len(texts), np.int64)
    for row_idx in np.flatnonzero(texts.is_valid()):
        lines = texts[row_idx].as_py().split("\n")
        keep_mask = decode_bitmap(bitmaps[row_idx].as_py(), len(lines))
        filtered_texts[row_idx], drop_counts[row_idx] = (
            "\n".join(compress(lines, keep_mask)),
            len(lines) - keep_mask.sum(),
        )
    return pa.StructArray.from_arrays(
        [pa.array(filtered_texts, pa.string()), drop_counts], ["text", "n_dropped"]
    )


def _get_line_hashes(lines: pa.Table | pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(lines["hash"])[0].view("S16")


def _build_sort_keys(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    keys = np.empty(len(hashes), _SORT_KEY)
    keys["hash"], keys["doc_id"] = hashes, doc_ids.view(np.uint64) ^ np.uint64(2**63)
    return keys.view("S24")
