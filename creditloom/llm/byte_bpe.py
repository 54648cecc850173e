"""Byte-level BPE that encodes each distinct word of the corpus once."""

import base64
import heapq
import uuid
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import count
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.llm.arrays import (
    binary_array,
    iter_document_blocks,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    find_run_starts,
    split_by_size,
)
from creditloom.llm.corpus import (
    compute_bucket_count,
    group_by_bucket,
    select_id_and_text,
    materialize,
)
from creditloom.llm.parcels import decode_varints, encode_varints
from creditloom.llm.word_splitter import WordSplitter

# Standard pre-tokenization pattern for byte-level BPE: contractions, letters, numbers, symbols and
# whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per block (the unit of map-side word deduplication) and per shuffle bucket.
BLOCK_BYTES = 16 * 2**20
BUCKET_BYTES = 72 * 2**20

_VALUES_AT_ONCE = 2**18
_FAR_PAGE = 255
# This byte never occurs in valid UTF-8, so it is safe as a word delimiter.
_BETWEEN_WORDS = b"\xff"

# Each block has one row of words per bucket, plus one layout row with a null bucket.
_EXPLODED = pa.schema(
    {
        "block": pa.string(),
        "bucket": pa.int32(),
        "payload": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "word_counts": pa.list_(pa.int64()),
        "levels": pa.binary(),
    }
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file, where each line holds a Base64-encoded token and its rank."""
    lines = map(bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not have a token for every byte")
    return ranks


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, token_ids`` per row, encoding each ``pattern`` match (word) independently.

    1. Explode each block of texts into its distinct words and a layout that records the word at
       each position. A word is therefore shuffled once per block, regardless of its frequency.
    2. Hash-partition the words, so all requests for a word are co-located and it is encoded once.
    3. Shuffle the token ids back to their source blocks and order them using the layout.

    There are no special tokens. Null or empty text yields no ids. Duplicate rows and rows with a
    null id are encoded like any other. The letter and number character classes match tiktoken's.
    """
    splitter = WordSplitter(pattern)
    texts = select_id_and_text(docs)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    buckets = compute_bucket_count(texts, BUCKET_BYTES)
    explode = partial(_split_into_word_buckets, splitter, block_bytes, buckets)
    # Block boundaries and ids are non-deterministic, so materialize them before they are reused.
    exploded = materialize(texts.mapInArrow(explode, from_arrow_schema(_EXPLODED)))

    def encode_requests(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _encode_bucket(ranks.value, requests)

    is_request = F.col("bucket").isNotNull()
    requests = exploded.where(is_request).select("block", "bucket", "payload")
    responses = group_by_bucket(requests, buckets).applyInArrow(
        encode_requests, requests.schema
    )
    blocks = exploded.where(~is_request).unionByName(
        responses, allowMissingColumns=True
    )
    return blocks.groupBy("block").applyInArrow(
        _reassemble_block, "doc_id long, token_ids array<int>"
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``; null for a null list or a null or unknown id.

    The id-to-bytes lookup table is only as large as the vocabulary. It is broadcast and applied
    map-side, which preserves token order and avoids a shuffle.
    """
    id_to_token = {rank: token for token, rank in read_ranks(ranks_path).items()}
    table = encoded.sparkSession.sparkContext.broadcast(
        pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
        )
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            sizes = id_lists.value_lengths().fill_null(0).to_numpy()
            for rows in split_by_size(sizes, _VALUES_AT_ONCE):
                yield _decode_token_ids(
                    id_lists[rows], sizes_to_offsets(sizes[rows]), table.value
                )

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode_batches, "binary")("token_ids")
    )


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Linked list of parts, indexed by start offset: end offset (0 once merged) and previous start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := ranks.get(word[start : start + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _split_into_word_buckets(
    splitter: WordSplitter,
    block_bytes: int,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_document_blocks(batches, block_bytes):
        block_id = uuid.uuid4().hex
        rows = [
            row | {"block": block_id}
            for row in _split_block_into_buckets(block, splitter, buckets)
        ]
        yield pa.RecordBatch.from_pylist(rows, _EXPLODED)


def _split_block_into_buckets(
    block: pa.RecordBatch, splitter: WordSplitter, buckets: int
) -> Iterator[dict]:
    """Yield the block's layout row, then one row of distinct words per bucket."""
    word_to_id = defaultdict(count().__next__)
    word_ids = array("i")
    word_counts = []
    for doc_words in splitter.split(block["text"]):
        word_ids.extend(map(word_to_id.__getitem__, doc_words))
        word_counts.append(len(doc_words))
    words = pa.array(list(word_to_id), pa.string())
    hashes = (xxhash.xxh3_64_intdigest(word.encode()) for word in word_to_id)
    bucket_ids = np.fromiter(hashes, np.uint64) % buckets
    word_to_id.clear()
    # Sort the words within each bucket so that they and their token ids compress better.
    request_order = pc.array_sort_indices(words).to_numpy()
    request_order = request_order[np.argsort(bucket_ids[request_order], kind="stable")]

    layout = _encode_layout(np.frombuffer(word_ids, np.intc), request_order)
    yield {"doc_ids": block["doc_id"].to_pylist(), "word_counts": word_counts} | layout
    for group in np.split(request_order, find_run_starts(bucket_ids[request_order]))[
        1:
    ]:
        joined_words = _BETWEEN_WORDS.join(
            words.take(group).cast(pa.binary()).to_pylist()
        )
        yield {
            "bucket": int(bucket_ids[group[0]]),
            "payload": zstandard.compress(joined_words),
        }


def _encode_layout(word_ids: np.ndarray, request_order: np.ndarray) -> dict[str, bytes]:
    """Dictionary-encode the word sequence, assigning the smallest codes to the most frequent words.

    A word's level is the floor of log2 of its count. The levels, stored in request order, are all
    that :func:`_decode_layout` needs to rebuild the same codes. Each code is split into a page of
    256 words and an offset within it, and similar bytes are stored together for better compression.
    """
    levels = np.log2(np.bincount(word_ids)[request_order]).astype(np.int8)
    codes = np.empty(len(request_order), np.uint32)
    codes[request_order[np.argsort(-levels, kind="stable")]] = np.arange(
        len(request_order)
    )
    pages = (codes >> 8)[word_ids]
    page_offsets = codes.astype(np.uint8)[word_ids]
    overflow_pages = encode_varints(pages[pages >= _FAR_PAGE])[0]
    pages = np.minimum(pages, _FAR_PAGE, out=pages).astype(np.uint8)
    payload = np.concatenate(
        [pages, page_offsets[pages == 0], page_offsets[pages > 0], overflow_pages]
    )
    return {
        "payload": zstandard.compress(payload, 1),
        "levels": zstandard.compress(levels),
    }


def _decode_layout(layout: Mapping[str, Any]) -> np.ndarray:
    """Return the word at each position, as an index into the block's words in request order."""
    num_words = sum(layout["word_counts"])
    payload = np.frombuffer(zstandard.decompress(layout["payload"]), np.uint8)
    pages, page_offsets, overflow_pages = np.split(payload, [num_words, 2 * num_words])
    codes = pages.astype(np.int32)
    first_page_count = np.count_nonzero(pages == 0)
    codes[pages == _FAR_PAGE] = decode_varints(overflow_pages)
    codes <<= 8
    codes[pages == 0] = page_offsets[:first_page_count]
    codes[pages > 0] |= page_offsets[first_page_count:]
    levels = np.frombuffer(zstandard.decompress(layout["levels"]), np.int8)
    return np.argsort(-levels, kind="stable").astype(np.int32)[codes]


def _encode_bucket(
    ranks: Mapping[bytes, int], requests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode the words of each request as token ids plus one, terminating each word with a zero."""
    cache: dict[bytes, bytes] = {}
    for batch in requests:
        responses = []
        for payload in batch["payload"]:
            words = zstandard.decompress(payload.as_py()).split(_BETWEEN_WORDS)
            for word in words:
                if word not in cache:
                    cache[word] = array("i", [*encode_word(word, ranks), -1]).tobytes()
            token_ids = np.frombuffer(b"".join(map(cache.__getitem__, words)), np.intc)
            responses.append(
                zstandard.compress(encode_varints((token_ids + 1).astype(np.uint32))[0])
            )
        columns = [batch["block"], batch["bucket"], pa.array(responses, pa.binary())]
        yield pa.record_batch(columns, ["block", "bucket", "payload"])


def _reassemble_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild each document's token ids from one block's encoded words and layout."""
    *responses, layout = pa.Table.from_batches(batches).sort_by("bucket").to_pylist()
    values = np.concatenate(
        [
            np.empty(0, np.int32),
            *(_decompress_varints(response["payload"]) for response in responses),
        ]
    )
    word_ends = np.flatnonzero(values == 0)
    token_ids_by_word = list_array(
        values[values > 0] - 1, np.append(0, word_ends - np.arange(len(word_ends)))
    )
    word_indices = _decode_layout(layout)
    word_counts = np.array(layout["word_counts"])
    doc_offsets = sizes_to_offsets(word_counts)
    for rows in split_by_size(word_counts, _VALUES_AT_ONCE):
        encoded_words = token_ids_by_word.take(
            word_indices[doc_offsets[rows.start] : doc_offsets[rows.stop]]
        )
        offsets = encoded_words.offsets.to_numpy()[sizes_to_offsets(word_counts[rows])]
        columns = [
            pa.array(layout["doc_ids"][rows], pa.int64()),
            list_array(encoded_words.values, offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "token_ids"])


def _decompress_varints(payload: bytes) -> np.ndarray:
    return decode_varints(
        np.frombuffer(zstandard.decompress(payload), np.uint8)
    ).astype(np.int32)


def _decode_token_ids(
    id_lists: pa.Array, offsets: np.ndarray, table: pa.Array
) -> pa.Array:
    """Decode each id list to bytes. The last row of ``table`` is a null sentinel for unknown ids."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = table.take(np.where((ids >= 0) & (ids < len(table)), ids, len(table) - 1))
    data, byte_offsets = flatten_bytes(tokens)
    unknown_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
    null_mask = id_lists.is_null().to_numpy(zero_copy_only=False)
    null_mask[np.searchsorted(offsets, unknown_indices, side="right") - 1] = True
    return binary_array(data, byte_offsets[offsets]).take(
        pa.array(np.arange(len(id_lists)), mask=null_mask)
    )
