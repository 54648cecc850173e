"""Compute Rabin-Karp rolling hashes over sliding word windows (n-grams) in a block of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from creditloom.llm.arrays import concat_ranges

# The multiplier must be odd to have an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


class Windows(NamedTuple):
    """Word windows in text order, each with two independent hashes of its word sequence.

    ``route`` selects a bucket, and windows are compared by ``fingerprint`` within that bucket.
    Bucket size stays constant as the corpus grows, so the collision probability per window stays
    near 10**-13 at any scale.
    """

    row: np.ndarray
    start: np.ndarray
    fingerprint: np.ndarray
    route: np.ndarray

    def take(self, indexer: np.ndarray) -> "Windows":
        """Return the windows selected by an index array or boolean mask."""
        return Windows(*(column[indexer] for column in self))


def hash_windows(texts: pa.Array, length: int, short_texts: bool = False) -> Windows:
    """Hash every window of ``length`` consecutive words, splitting texts on ASCII whitespace.

    With ``short_texts``, a text with at least one but fewer than ``length`` words is one window.
    """
    word_hashes, offsets = _hash_words(texts)
    word_counts = np.diff(offsets)
    window_counts = np.maximum(
        word_counts - length + 1, (word_counts > 0) & short_texts
    )
    row = np.repeat(np.arange(len(texts)), window_counts)
    start = concat_ranges(0, window_counts)
    flat_start = np.repeat(offsets[:-1], window_counts) + start
    flat_end = flat_start + np.repeat(np.minimum(word_counts, length), window_counts)

    # The hash of words i to j is the sum of word[k] * BASE**(j - k). Compute it as a scaled
    # difference of two prefix sums of word[k] * BASE**-k.
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), offsets[-1])
    scale = _powers(_HASH_BASE, offsets[-1])[flat_end - 1]
    hashes = []
    for values in word_hashes:
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * inverse_powers, out=prefix_sums[1:])
        hashes.append((prefix_sums[flat_end] - prefix_sums[flat_start]) * scale)
    # Drop the low bits of the routing hash, which are poorly mixed in a polynomial modulo 2**64.
    return Windows(row, start, hashes[0], hashes[1] >> 24)


def _hash_words(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return two hashes per word, and the offset of each text's first word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    codes = words.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(words.dictionary, b"").as_py())
    codes = np.delete(codes, empty_indices)
    offsets = offsets - np.searchsorted(empty_indices, offsets)
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, unique_words)), "<u8")
    return [digests[0::2][codes], digests[1::2][codes]], offsets


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
