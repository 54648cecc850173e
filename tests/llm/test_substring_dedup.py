"""Tests for substring deduplication, validated against a brute-force set of earlier windows."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import Table

from creditloom.llm import parcels
from creditloom.llm.parcels import HASHES, BatchedShuffle, unpack_field
from creditloom.llm.substring_dedup import dedup_substrings
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_corpus_with_duplicates


@pytest.mark.parametrize(("window", "fan_out"), [(1, 100), (3, 1), (20, 100)])
def test_repeated_windows_merge_into_maximal_intervals(
    spark, as_if_large, monkeypatch, window, fan_out
):
    monkeypatch.setattr(parcels, "FOLD_RECORDS", 10)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    corpus = make_corpus_with_duplicates()
    expected = brute_force.flag_kept_words(corpus, window)
    result = dedup_substrings(documents(spark, corpus), window).collect()
    assert sorted(row.doc_id for row in result) == sorted(expected)
    for row in result:
        flagged_words = expected[row.doc_id]
        keep_mask = [keep for _, keep in flagged_words]
        assert brute_force.split_words(row.text) == [
            word for word, keep in flagged_words if keep
        ]
        assert (row.n_words, row.n_removed) == (len(keep_mask), keep_mask.count(False))
        boundaries = np.flatnonzero(np.diff([True, *keep_mask, True])).tolist()
        assert [
            boundary for interval in row.removed for boundary in interval
        ] == boundaries


def test_preserves_whitespace_and_handles_null_and_duplicate_ids(spark):
    corpus = [
        (1, " a b\tc "),
        (1, " a b\tc "),
        (2, "x\n\na  b c\ny\n"),
        (2, None),
        (None, "a b c"),
    ]
    result = dedup_substrings(documents(spark, corpus), 3).select("doc_id", "text")
    assert rows(result) == [(None, "a b c"), (1, " a b\tc "), (2, "x\n\ny\n")]


@pytest.mark.parametrize("corpus", [[], [(1, None), (2, "")]])
def test_tables_without_words(spark, corpus):
    result = dedup_substrings(documents(spark, corpus)).select(
        "n_words", "n_removed", "text"
    )
    assert rows(result) == [(0, 0, "")] * len(corpus)


@given(st.lists(st.tuples(st.integers(0, 70_000), st.integers(-(2**63), 2**63 - 1))))
def test_batched_shuffle_pack_unpack_round_trip(records):
    buckets, values = np.array(records, np.int64).reshape(-1, 2).T.copy()
    shuffle = BatchedShuffle(1_000, HASHES, "numbers")
    partition_keys = (buckets % 3 * 400).view(np.uint64)
    packed = Table.from_batches(
        [shuffle.pack(partition_keys, values.view(np.uint64), values)]
    )
    expected = values[np.argsort(buckets % 3, kind="stable")].tolist()
    assert unpack_field(packed, "numbers").tolist() == expected
    assert unpack_field(packed, HASHES).view(np.int64).tolist() == expected
