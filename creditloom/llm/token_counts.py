"""Compute the exact token count of every prefix of each text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import binary_array, iter_text_blocks
from creditloom.llm.corpus import sanitize_text
from creditloom.llm.word_tokenizer import TOKENIZER_BLOCK_BYTES, WordTokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``counted_text`` and its lookup table ``prefix_counts``.

    The table holds the token count of each prefix of ``counted_text`` encoded on its own, including
    prefixes that end mid-word. Persist it with the corpus to use :func:`count_prefix_tokens`,
    :func:`max_prefix_length` and :func:`truncate` without the tokenizer. It is delta-encoded as one
    signed byte per prefix, starting with the empty prefix. Deltas can be negative.

    ``counted_text`` is the NFC-normalized text that the tokenizer reads, and has the same tokens
    as the original. ``n_bytes`` is the UTF-8 size of the original text.

    Rows are processed independently with no shuffle, so duplicate rows and rows with a null id are
    counted like any other. Null or empty text has no tokens.
    """
    tokenizer = WordTokenizer(tokenizer_path)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts, TOKENIZER_BLOCK_BYTES):
                yield _build_prefix_counts(tokenizer, texts[block].to_pylist())

    result = F.arrow_udf(count_batches, "composed string, steps binary, total long")(
        sanitize_text()
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(sanitize_text()).cast("long"),
            "n_tokens": result["total"],
            "counted_text": F.coalesce(result["composed"], sanitize_text()),
            "prefix_counts": result["steps"],
        }
    )


def count_prefix_tokens(
    n_chars: Column | int, counts_col: str = "prefix_counts"
) -> Column:
    """Return the token count of the first ``n_chars`` characters, or the whole text if shorter."""
    return F.arrow_udf(_lookup_prefix_counts, "long")(
        counts_col, F.lit(n_chars).cast("long")
    )


def max_prefix_length(
    budget: Column | int, counts_col: str = "prefix_counts"
) -> Column:
    """Return the length of the longest prefix within ``budget`` tokens, or null if none fits."""
    return F.arrow_udf(_lookup_max_prefix_lengths, "long")(
        counts_col, F.lit(budget).cast("long")
    )


def truncate(counted_docs: DataFrame, budget: Column | int) -> DataFrame:
    """Add ``truncated_text``, the longest prefix within ``budget`` tokens.

    ``counted_docs`` is the result of :func:`count_tokens`.
    """
    prefix = F.substr("counted_text", F.lit(1), max_prefix_length(budget).cast("int"))
    return counted_docs.withColumn("truncated_text", prefix)


def _build_prefix_counts(tokenizer: WordTokenizer, texts: list[str]) -> pa.Array:
    normalized = [tokenizer.compose(text) for text in texts]
    deltas, offsets = tokenizer.count_steps(normalized)
    changed = pa.array(
        [new if new != old else None for new, old in zip(normalized, texts)], "string"
    )
    totals = np.add.reduceat(deltas, offsets[:-1], dtype=np.int32).astype(np.int64)
    columns = [changed, binary_array(deltas, offsets), totals]
    return pa.StructArray.from_arrays(columns, ["composed", "steps", "total"])


def _lookup_prefix_counts(tables: pa.Array, lengths: pa.Array) -> pa.Array:
    token_counts = [
        None if counts is None else counts[np.clip(length, 0, len(counts) - 1)]
        for counts, length in _iter_prefix_lookups(tables, lengths)
    ]
    return pa.array(token_counts, pa.int64())


def _lookup_max_prefix_lengths(tables: pa.Array, budgets: pa.Array) -> pa.Array:
    max_lengths = [
        None if counts is None or budget < 0 else np.flatnonzero(counts <= budget)[-1]
        for counts, budget in _iter_prefix_lookups(tables, budgets)
    ]
    return pa.array(max_lengths, pa.int64())


def _iter_prefix_lookups(
    tables: pa.Array, limits: pa.Array
) -> Iterator[tuple[np.ndarray | None, int]]:
    """Yield each row's decoded prefix counts (None if either input is null) and its limit."""
    for table, limit in zip(tables, limits.to_pylist()):
        is_valid = table.is_valid and limit is not None
        yield (
            np.frombuffer(table.as_py(), np.int8).cumsum() if is_valid else None
        ), limit
