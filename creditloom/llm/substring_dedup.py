"""Deduplicate substrings by removing passages that occur earlier in the corpus."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import iter_document_blocks, list_array, find_run_starts
from creditloom.llm.corpus import (
    left_join_on_doc_id,
    compute_bucket_count,
    select_texts_with_id,
    deduplicate_by_id,
    materialize,
    sanitize_text,
)
from creditloom.llm.parcels import (
    HASHES,
    BatchedShuffle,
    coalesce_batches,
    unpack_field,
)
from creditloom.llm.windows import hash_windows
from creditloom.models.batches import splitmix64

WINDOW_WORDS = 20

_INTERVALS_TYPE = "array<struct<start: long, end: long>>"


def dedup_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the intervals found by :func:`find_repeated_intervals` from ``text``.

    Adds ``n_words`` (before removal), ``n_removed`` and the intervals as ``removed``. Whitespace
    following a removed interval is also removed; the rest of the text is unchanged. Null or empty
    text has no words. Rows with the same id are deduplicated, keeping the one whose text sorts
    last. Rows with a null id keep all their words.
    """
    docs = deduplicate_by_id(docs)
    joined = left_join_on_doc_id(docs, find_repeated_intervals(docs, window))
    removed = F.coalesce("removed", F.array().cast(_INTERVALS_TYPE))
    deduped = F.arrow_udf(_remove_word_intervals, "text string, n_words long")(
        sanitize_text(), removed
    )
    n_removed = F.aggregate(
        removed,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return joined.withColumns(
        {
            "text": F.coalesce(deduped["text"], sanitize_text()),
            "n_words": deduped["n_words"],
            "n_removed": n_removed,
            "removed": removed,
        }
    )


def find_repeated_intervals(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id, removed`` for each document with a duplicate passage. Ids must be unique.

    ``removed`` lists the maximal intervals ``[start, end)`` of word positions covered by a sequence
    of ``window`` words that also occurs earlier, either in a document with a smaller id or at an
    earlier position in the same document. Words are delimited by ASCII whitespace.

    Each window gets a Rabin-Karp hash. Duplicates within a block of documents are detected locally,
    so even the most frequent hash is shuffled only once per block. The remaining windows are
    shuffled by hash, and all but the first occurrence of each are then shuffled by document and
    merged into intervals.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts_with_id(docs)
    n_buckets = compute_bucket_count(texts)
    by_hash = BatchedShuffle(n_buckets, HASHES, "doc_ids", "starts")
    by_document = BatchedShuffle(n_buckets, "doc_ids", "starts")

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts in _find_duplicate_windows(batches):
            yield by_document.pack(splitmix64(doc_ids), doc_ids, starts)

    def merge_bucket(packed: pa.Table) -> pa.Table:
        return _merge_windows(packed, window)

    # Sort so that a task retried after an executor failure produces the same blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    windows = sorted_texts.mapInArrow(
        partial(_partition_windows, window, by_hash), by_hash.schema
    )
    duplicates = by_hash.deliver(windows).applyInArrow(
        find_duplicates, by_document.schema
    )
    merged = by_document.deliver(duplicates).applyInArrow(
        merge_bucket, f"doc_id long, removed {_INTERVALS_TYPE}"
    )
    return materialize(merged)


def _partition_windows(
    window: int, by_hash: BatchedShuffle, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each block's first occurrences by hash and its duplicates by document.

    The duplicates need no further comparison, so they are emitted with a null hash.
    """
    for block in iter_document_blocks(batches):
        windows = hash_windows(block["text"], window)
        is_duplicate = pd.Index(windows.fingerprint).duplicated()
        distinct = windows.take(~is_duplicate)
        duplicates = windows.take(is_duplicate)
        ids = block["doc_id"].to_numpy()
        yield by_hash.pack(
            distinct.route, distinct.fingerprint, ids[distinct.row], distinct.start
        )
        yield by_hash.pack(
            splitmix64(ids)[duplicates.row], None, ids[duplicates.row], duplicates.start
        )


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document ids and start positions of all but the first window with each hash.

    Only first occurrences are kept in memory between batches.
    """
    hashes, doc_ids, starts = (
        np.empty(0, np.uint64),
        np.empty(0, np.int64),
        np.empty(0, np.int64),
    )
    for packed in coalesce_batches(batches):
        known_duplicates = packed.filter(packed[HASHES].is_null())
        yield unpack_field(known_duplicates, "doc_ids"), unpack_field(
            known_duplicates, "starts"
        )

        packed = packed.drop_null()
        hashes = np.append(hashes, unpack_field(packed, HASHES))
        doc_ids = np.append(doc_ids, unpack_field(packed, "doc_ids"))
        starts = np.append(starts, unpack_field(packed, "starts"))
        shared = np.flatnonzero(pd.Index(hashes).duplicated(keep=False))
        shared = shared[np.lexsort((starts[shared], doc_ids[shared]))]
        duplicates = shared[pd.Index(hashes[shared]).duplicated()]
        yield doc_ids[duplicates], starts[duplicates]
        hashes, doc_ids, starts = (
            np.delete(field, duplicates) for field in (hashes, doc_ids, starts)
        )


def _merge_windows(packed: pa.Table, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent duplicate windows into intervals."""
    doc_ids = unpack_field(packed, "doc_ids")
    starts = unpack_field(packed, "starts")
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts = doc_ids[order], starts[order]
    first_idx = find_run_starts(doc_ids, np.cumsum(np.diff(starts, prepend=0) > window))
    last_idx = np.append(first_idx[1:], len(starts)) - 1
    bounds = [starts[first_idx], starts[last_idx] + window]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    doc_offsets = find_run_starts(doc_ids[first_idx])
    removed = list_array(spans, np.append(doc_offsets, len(first_idx)))
    return pa.table({"doc_id": doc_ids[first_idx][doc_offsets], "removed": removed})


def _remove_word_intervals(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Return each text with its intervals removed (null if unchanged) and its prior word count."""
    deduped_texts, word_counts = [], []
    for value, spans in zip(texts.cast(pa.binary()), removed.to_pylist()):
        text = value.as_py()
        codes = np.frombuffer(b" " + text, np.uint8)
        is_space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])
        word_counts.append(len(word_starts))
        if spans:
            bounds = [bound for span in spans for bound in (span["start"], span["end"])]
            offsets = [
                0,
                *np.append(word_starts, len(text))[bounds].tolist(),
                len(text),
            ]
            deduped_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        else:
            deduped_texts.append(None)
    columns = [pa.array(deduped_texts, pa.string()), pa.array(word_counts, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["text", "n_words"])
