"""Brute-force reference implementations of the deduplication operators. Ids must be unique."""

import re
from itertools import combinations

from tests.llm.corpora import Document

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE_CHARS}]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def flag_kept_lines(corpus: list[Document]) -> dict[int, list[tuple[str, bool]]]:
    """Return each document's ``(line, keep)`` pairs under line deduplication."""
    first_doc_ids, flagged_lines = {}, {}
    for doc_id, text in sorted(corpus):
        lines = (text or "").split("\n")
        keys = [ascii_lower(line).strip(WHITESPACE_CHARS) for line in lines]
        keep_flags = [
            len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
        flagged_lines[doc_id] = list(zip(lines, keep_flags))
    return flagged_lines


def flag_kept_words(
    corpus: list[Document], window_size: int
) -> dict[int, list[tuple[str, bool]]]:
    """Return each document's ``(word, keep)`` pairs under n-gram deduplication."""
    seen, flagged_words = set(), {}
    for doc_id, text in sorted(corpus):
        words = split_words(text)
        keep_flags = [True] * len(words)
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                keep_flags[start : start + window_size] = [False] * window_size
            seen.add(ngram)
        flagged_words[doc_id] = list(zip(words, keep_flags))
    return flagged_words


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_similar_pairs(
    corpus: list[Document], shingle_size: int, threshold_pct: int
) -> list[tuple[int, int]]:
    """Return all document id pairs with a Jaccard similarity of at least ``threshold_pct`` percent."""
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in corpus}
    pairs = []
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            pairs.append((left_id, right_id))
    return pairs


def near_duplicates(
    corpus: list[Document], shingle_size: int, threshold_pct: int
) -> list[tuple[int, int, int]]:
    """Return the id, distinct shingle count and connected component id of each document."""
    component_ids = {doc_id: doc_id for doc_id, _ in corpus}
    for pair in find_similar_pairs(corpus, shingle_size, threshold_pct):
        min_id, max_id = sorted(map(component_ids.get, pair))
        component_ids = {
            doc_id: min_id if old_id == max_id else old_id
            for doc_id, old_id in component_ids.items()
        }
    return [
        (doc_id, len(shingles(text, shingle_size)), component_ids[doc_id])
        for doc_id, text in sorted(corpus)
    ]
