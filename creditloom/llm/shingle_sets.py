"""Build each document's set of word shingles, sorted by a corpus-wide global order."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import iter_document_blocks, list_array, sizes_to_offsets
from creditloom.llm.corpus import materialize
from creditloom.llm.parcels import HASHES, BatchedShuffle, unpack_field
from creditloom.llm.windows import Windows, hash_windows
from creditloom.models.batches import splitmix64

BUCKET_SHINGLES = 2**20

# One in PROBE_RATE occurrences is sampled to detect hot shingles that would skew a bucket. A
# shingle is hot if it has at least MIN_PROBES samples and at least 1 / MAX_HOT of all samples.
# This caps the number of hot shingles at MAX_HOT, so all of them can be broadcast.
PROBE_RATE = 256
MIN_PROBES = 8
MAX_HOT = 2**21

# An element packs a shingle's serial number into these low bits and its rarity into the high bits.
_SERIAL_BITS = 52
_HOT_RARITY, _PAIR_RARITY = 0, 1000

_SETS = "doc_id long, n_shingles long, elements array<long>, digest binary"


def compute_set_stats(texts: DataFrame, words: int) -> DataFrame:
    """Return ``doc_id, n_shingles, probes``: each set's size and a small sample of its shingles."""
    schema = "doc_id long, n_shingles long, probes array<long>"
    return materialize(texts.mapInArrow(partial(_measure, words), schema))


def build_ordered_sets(
    texts: DataFrame, set_stats: DataFrame, words: int, percent: int
) -> DataFrame:
    """Return ``doc_id, n_shingles, elements, digest`` for near-duplicate candidates.

    Computes the document frequency of every shingle. Shingles that occur in only one document
    cannot contribute to an intersection and are dropped; the rest become ``elements``, which ascend
    from most to least frequent. A document that shares less than ``percent`` of its shingles cannot
    reach the similarity threshold and is omitted. Documents with equal sets have equal ``digest``.

    ``set_stats`` is the result of :func:`compute_set_stats`.
    """
    sc = texts.sparkSession.sparkContext
    n_shingles, n_probes = (
        set_stats.select(F.sum("n_shingles"), F.sum(F.size("probes"))).fillna(0).first()
    )
    n_buckets = max(-(-n_shingles // BUCKET_SHINGLES), sc.defaultParallelism)
    hot = sc.broadcast(_find_hot_shingles(set_stats, n_probes))
    by_hash = BatchedShuffle(n_buckets, HASHES, "doc_ids")
    by_document = BatchedShuffle(n_buckets, "rarities", "serials", "doc_ids")

    def count_bucket(packed: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_count_shingles(packed, by_document, hot.value)])

    def assemble_bucket(packed: pa.Table) -> pa.Table:
        return _assemble_sets(packed, percent)

    shingles = texts.mapInArrow(
        partial(_partition_shingles, words, by_hash, hot), by_hash.schema
    )
    shared = by_hash.deliver(shingles).applyInArrow(count_bucket, by_document.schema)
    headers = set_stats.drop("probes").mapInArrow(
        partial(_partition_set_sizes, by_document), by_document.schema
    )
    return materialize(
        by_document.deliver(shared.union(headers)).applyInArrow(assemble_bucket, _SETS)
    )


def _find_hot_shingles(set_stats: DataFrame, probes: int) -> pd.Index:
    """Return the hashes of the hot shingles, most frequent first."""
    counts = set_stats.select(F.explode("probes").alias("hash")).groupBy("hash").count()
    hot = counts.where(F.col("count") >= max(MIN_PROBES, probes / MAX_HOT)).toArrow()
    hot = hot.sort_by([("count", "descending"), ("hash", "ascending")])
    return pd.Index(hot["hash"].to_numpy().view(np.uint64))


def _extract_shingles(block: pa.RecordBatch, words: int) -> tuple[Windows, np.ndarray]:
    """Return each document's distinct shingles and their hashes salted with the document id."""
    windows = hash_windows(pc.ascii_lower(block["text"]), words, short_texts=True)
    salted_hashes = splitmix64(
        windows.fingerprint + splitmix64(block["doc_id"].to_numpy())[windows.row]
    )
    is_first = ~pd.Index(salted_hashes).duplicated()
    return windows.take(is_first), salted_hashes[is_first]


def _measure(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_document_blocks(batches):
        shingles, salted_hashes = _extract_shingles(block, words)
        sampled = shingles.take(salted_hashes % PROBE_RATE == 0)
        offsets = sizes_to_offsets(np.bincount(sampled.row, minlength=len(block)))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": np.bincount(shingles.row, minlength=len(block)),
                "probes": list_array(sampled.fingerprint.view(np.int64), offsets),
            }
        )


def _partition_shingles(
    words: int,
    by_hash: BatchedShuffle,
    hot: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition shingles by hash, salting hot shingles with the document id to avoid skew."""
    for block in iter_document_blocks(batches):
        shingles, salted_hashes = _extract_shingles(block, words)
        partition_keys = np.where(
            hot.value.get_indexer(shingles.fingerprint) < 0,
            shingles.route,
            salted_hashes,
        )
        doc_ids = block["doc_id"].to_numpy()[shingles.row]
        yield by_hash.pack(partition_keys, shingles.fingerprint, doc_ids)


def _count_shingles(
    packed: pa.Table, by_document: BatchedShuffle, hot: pd.Index
) -> pa.RecordBatch:
    """Emit the rarity and serial number of a bucket's shared shingles, partitioned by document."""
    codes, hashes = pd.factorize(unpack_field(packed, HASHES))
    counts = np.bincount(codes)
    hot_ranks = hot.get_indexer(hashes)
    # Assign serial numbers in hash order so that they are deterministic across task retries.
    non_hot = np.flatnonzero((counts > 1) & (hot_ranks < 0))
    non_hot = non_hot[np.argsort(hashes[non_hot])]
    serials = hot_ranks.copy()
    rarities = np.full(len(hashes), _HOT_RARITY)
    serials[non_hot] = (
        np.arange(len(non_hot)) * by_document.buckets + packed["bucket"][0].as_py()
    )
    rarities[non_hot] = _PAIR_RARITY - np.round(16 * np.log2(counts[non_hot] / 2))

    shared = np.flatnonzero(serials[codes] >= 0)
    codes = codes[shared]
    doc_ids = unpack_field(packed, "doc_ids")[shared]
    return by_document.pack(
        splitmix64(doc_ids), rarities[codes], serials[codes], doc_ids
    )


def _partition_set_sizes(
    by_document: BatchedShuffle, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit header rows, which have null ``rarities`` and store the set sizes in ``serials``."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        yield by_document.pack(splitmix64(doc_ids), None, sizes, doc_ids)


def _assemble_sets(packed: pa.Table, percent: int) -> pa.Table:
    headers = packed.filter(packed["rarities"].is_null())
    packed = packed.drop_null()
    doc_ids, sizes = unpack_field(headers, "doc_ids"), unpack_field(headers, "serials")
    rows = pd.Index(doc_ids).get_indexer(unpack_field(packed, "doc_ids"))
    n_shared = np.bincount(rows, minlength=len(doc_ids))
    is_candidate = (n_shared > 0) & (100 * n_shared >= percent * sizes)

    elements = unpack_field(packed, "rarities") << _SERIAL_BITS
    elements = (elements | unpack_field(packed, "serials"))[is_candidate[rows]]
    elements = elements[np.lexsort((elements, rows[is_candidate[rows]]))]
    doc_ids, sizes, offsets = (
        doc_ids[is_candidate],
        sizes[is_candidate],
        sizes_to_offsets(n_shared[is_candidate]),
    )
    # A set with an unshared shingle cannot equal any other, so its document id is its digest.
    digests = [
        (
            xxhash.xxh3_128_digest(elements[start:end])
            if end - start == size
            else doc_id.tobytes()
        )
        for doc_id, size, start, end in zip(doc_ids, sizes, offsets, offsets[1:])
    ]
    columns = [
        doc_ids,
        sizes,
        list_array(elements, offsets),
        pa.array(digests, pa.binary()),
    ]
    return pa.table(columns, ["doc_id", "n_shingles", "elements", "digest"])
