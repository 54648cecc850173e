"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import parcels, shingle_sets
from creditloom.llm.components import connected_components
from creditloom.llm.jaccard_join import (
    drop_near_duplicates,
    count_similar_documents,
    find_near_duplicates,
)
from creditloom.llm.set_trie import OrderedSet, SetTrie
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    make_corpus_with_duplicates,
)
from tests.samples import make_df

SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
)


@settings(deadline=None)
@given(SETS_STRATEGY, SETS_STRATEGY, st.integers(1, 100))
def test_trie_matches_brute_force_pairs(indexed_sets, probe_sets, threshold_pct):
    def to_ordered_sets(sets):
        return [
            OrderedSet(len(shared) + num_unique, np.array(sorted(shared)))
            for shared, num_unique in sets
        ]

    matches = SetTrie(to_ordered_sets(indexed_sets)).matches(
        to_ordered_sets(probe_sets), threshold_pct
    )
    assert sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    ) == [
        (set_id, probe_id)
        for set_id, (left, num_left_unique) in enumerate(indexed_sets)
        for probe_id, (right, num_right_unique) in enumerate(probe_sets)
        if 100 * len(left & right)
        >= threshold_pct * (len(left | right) + num_left_unique + num_right_unique)
    ]


@pytest.mark.parametrize(("words", "percent", "fan_out"), [(3, 90, 100), (5, 80, 1)])
def test_components_match_brute_force(spark, monkeypatch, words, percent, fan_out):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(shingle_sets, "PROBE_RATE", 2)
    # Of these two pairs, the first is exactly at the threshold and the second just below it.
    boundary_texts = [
        " ".join(f"{prefix}{n}" for n in range(num_shingles + words - 1))
        for prefix, num_shingles in [
            ("p", 100),
            ("p", percent),
            ("q", 100),
            ("q", percent - 1),
        ]
    ]
    corpus = make_corpus_with_duplicates() + list(
        enumerate(boundary_texts, start=20_000)
    )
    result = rows(find_near_duplicates(documents(spark, corpus), words, percent))
    assert result == brute_force.near_duplicates(corpus, words, percent)
    assert [component for *_, component in result[-5:-1]] == [
        20_000,
        20_000,
        20_002,
        20_003,
    ]


def test_splitting_group_into_blocks_preserves_components(spark):
    text = generate_text(3, 60)
    corpus = [
        (n, replace_random_words(text, n, 1 + n % 3, spare_words=1)) for n in range(200)
    ]
    expected = brute_force.near_duplicates(corpus, 3, 90)
    assert 10 < len({component for *_, component in expected}) < 150
    assert (
        rows(find_near_duplicates(documents(spark, corpus), 3, 90, block_weight=3_000))
        == expected
    )


def test_counts_each_pair_once_across_duplicates_groups_and_blocks(spark):
    text = generate_text(3, 60)
    corpus = [
        (n, replace_random_words(text, n, n % 3, spare_words=1)) for n in range(60)
    ]
    corpus += [(60, None), (61, "")]
    expected_counts = Counter(
        doc_id
        for pair in brute_force.find_similar_pairs(corpus, 3, 85)
        for doc_id in pair
    )
    counts_df = count_similar_documents(
        documents(spark, corpus), 3, 85, block_weight=5_000
    )
    assert rows(counts_df) == [
        (doc_id, expected_counts[doc_id]) for doc_id, _ in corpus
    ]


def test_keeps_one_document_per_component_and_rows_with_null_id(spark):
    text = generate_text(4, 200)
    corpus = [
        (5, text),
        (5, text),
        (6, replace_random_words(text, 0, 1)),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs_df = documents(spark, corpus)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        (None, text),
        (5, text),
        (7, None),
        (8, None),
    ]


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_maps_long_chain_to_min_id(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(71, 70)]
    components_df = connected_components(
        make_df(spark, edges, "doc_id LONG, parent LONG")
    )
    assert rows(components_df) == [(doc_id, 0) for doc_id in range(1, 60)] + [(71, 70)]
