"""Features that measure how closely a text resembles prose, for any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.arrays import flatten_bytes, find_run_starts

_PUNCTUATION = ",;:"
_SENTENCE_TERMINATORS = ".?"
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "comma_share": _PUNCTUATION.encode(),
    "stop_share": _SENTENCE_TERMINATORS.encode(),
    "symbol_share": string.punctuation.encode().translate(
        None, (_PUNCTUATION + _SENTENCE_TERMINATORS).encode()
    ),
    "non_ascii_share": bytes(range(128, 256)),
}

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "distinct_pair_share",
    "log_words_per_line",
    "distinct_line_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per entry in ``FEATURE_NAMES`` and one column per text.

    Ratios with a zero denominator are 0.
    """
    n_texts = len(texts)
    features = {}
    data, offsets = flatten_bytes(texts)
    for name, class_bytes in _BYTE_CLASSES.items():
        positions = np.flatnonzero(np.isin(np.arange(256), list(class_bytes))[data])
        features[name] = _safe_ratio(
            np.diff(np.searchsorted(positions, offsets)), np.diff(offsets)
        )

    rows, codes, vocabulary = _pieces(pc.ascii_split_whitespace(texts))
    n_words = np.bincount(rows, minlength=n_texts)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(rows, word_values[codes], n_texts), n_words)

    distinct_words, top_word_count = _distinct_and_mode_counts(rows, codes, n_texts)
    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    repeat_starts = bigram_starts[codes[bigram_starts] == codes[bigram_starts + 1]]
    bigrams = (
        pa.array(codes[bigram_starts] << 32 | codes[bigram_starts + 1])
        .dictionary_encode()
        .indices
    )
    distinct_bigrams, _ = _distinct_and_mode_counts(
        rows[bigram_starts], bigrams.to_numpy(), n_texts
    )
    line_rows, line_codes, _ = _pieces(pc.split_pattern(texts, "\n"))
    n_lines = np.bincount(line_rows, minlength=n_texts)
    features |= {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(mean_per_text(lengths)),
        "short_word_share": mean_per_text(has_letter & (lengths <= 3)),
        "long_word_share": mean_per_text(lengths >= 15),
        "letterless_word_share": mean_per_text(~has_letter),
        "distinct_word_share": _safe_ratio(distinct_words, n_words),
        "top_word_share": _safe_ratio(top_word_count, n_words),
        "echoed_word_share": _safe_ratio(
            np.bincount(rows[repeat_starts], minlength=n_texts), n_words - 1
        ),
        "distinct_pair_share": _safe_ratio(distinct_bigrams, n_words - 1),
        "log_words_per_line": np.log1p(_safe_ratio(n_words, n_lines)),
        "distinct_line_share": _safe_ratio(
            _distinct_and_mode_counts(line_rows, line_codes, n_texts)[0], n_lines
        ),
    }
    return np.array([features[name] for name in FEATURE_NAMES])


def _pieces(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and dictionary code of each non-empty string, and the dictionary."""
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    non_empty = codes != pc.index(encoded.dictionary, "").as_py()
    return (
        lists.value_parent_indices().to_numpy()[non_empty],
        codes[non_empty],
        encoded.dictionary,
    )


def _distinct_and_mode_counts(
    rows: np.ndarray, codes: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's number of distinct codes and the count of its most frequent code."""
    keys = np.sort(rows << 32 | codes)
    starts = find_run_starts(keys)
    run_rows = keys[starts] >> 32
    mode_counts = np.zeros(n_rows, np.int64)
    np.maximum.at(mode_counts, run_rows, np.diff(starts, append=len(keys)))
    return np.bincount(run_rows, minlength=n_rows), mode_counts


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
