"""Tests for exact deduplication, checked against in-memory grouping by normalized text."""

import hashlib
import re
from collections import defaultdict

from creditloom.llm.exact_dedup import find_exact_duplicates
from tests.comparison import rows
from tests.llm.brute_force import WHITESPACE_CHARS
from tests.llm.corpora import documents, make_corpus_with_duplicates


def test_groups_duplicates_across_range_partitions_and_batches(spark, as_if_large):
    corpus = make_corpus_with_duplicates() + [
        (20_000 + n, "same start " * 9 + str(n % 7)) for n in range(60)
    ]
    doc_ids_by_text = defaultdict(list)
    for doc_id, text in corpus:
        doc_ids_by_text[re.sub(f"[{WHITESPACE_CHARS}]+", " ", text or "")].append(
            doc_id
        )
    assert rows(find_exact_duplicates(documents(spark, corpus))) == sorted(
        (
            doc_id,
            min(doc_ids),
            len(doc_ids),
            doc_id == min(doc_ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, doc_ids in doc_ids_by_text.items()
        for doc_id in doc_ids
    )


def test_counts_duplicate_rows_and_orders_null_ids_last(spark, as_if_large):
    corpus = [(2, "a"), (2, "a"), (None, "a"), (2, " a"), (None, "b"), (None, "b")]
    assert rows(
        find_exact_duplicates(documents(spark, corpus)).drop("text_sha256")
    ) == [
        (None, None, 2, True),
        (None, None, 2, True),
        (None, 2, 3, False),
        (2, 2, 1, True),
        (2, 2, 3, True),
        (2, 2, 3, True),
    ]


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
