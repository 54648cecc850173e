"""Tests for sequence packing: completeness, capacity limits and packing efficiency."""

import bisect
import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.llm.inputs import WORD_TOKENIZER, resolve_tokenizer_path
from creditloom.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from creditloom.llm.packing_plan import (
    solve_bounded_knapsack,
    plan_sequences,
    solve_configuration_lp,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.samples import make_df


def count_packed_sequences(lengths: list[int], capacity: int) -> int:
    patterns = plan_sequences(
        np.bincount(np.array(lengths, int), minlength=capacity + 1)
    )
    assert all(sum(pattern.lengths) <= capacity for pattern in patterns)
    packed_lengths = [
        length for pattern in patterns for length in pattern.lengths * pattern.sequences
    ]
    assert sorted(packed_lengths) == sorted(lengths)
    return sum(pattern.sequences for pattern in patterns)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_idx) if bin_idx < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@settings(deadline=None, max_examples=30)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_every_piece_is_planned_once(lengths):
    assert count_packed_sequences(lengths, 20) <= best_fit_decreasing(lengths, 20) + 1


def test_configuration_lp_beats_greedy_packing():
    lengths = [51, 27, 26, 23, 23] * 600
    assert best_fit_decreasing(lengths, 100) == 1100
    assert count_packed_sequences(lengths, 100) <= 905
    solution = solve_configuration_lp(
        np.array([23, 26, 27, 51]), np.array([2, 1, 1, 1]) * 600, 100
    )
    assert sum(solution.values()) == pytest.approx(900, rel=0.01)


@pytest.mark.parametrize("typical", [100, 400])
def test_lognormal_lengths_pack_at_least_as_well_as_best_fit(typical):
    samples = np.random.default_rng(0).lognormal(math.log(typical), 0.7, 20_000)
    lengths = samples.astype(int).clip(1, 1024).tolist()
    assert (
        count_packed_sequences(lengths, 1024)
        <= best_fit_decreasing(lengths, 1024) * 1.001
    )


def test_configuration_lp_beats_best_fit_without_short_pieces():
    lengths = np.random.default_rng(0).integers(900, 2200, 30_000).tolist()
    assert count_packed_sequences(lengths, 4096) < 0.98 * best_fit_decreasing(
        lengths, 4096
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 12), st.integers(0, 9), st.integers(1, 3)), max_size=4
    )
)
def test_knapsack_matches_brute_force(items):
    sizes, values, max_counts = np.array(items, int).reshape(-1, 3).T
    candidates = [
        np.array(counts, int)
        for counts in product(*(range(limit + 1) for limit in max_counts))
    ]
    selected = list(solve_bounded_knapsack(sizes, values, max_counts, 12))
    assert sizes[selected].sum() <= 12
    assert values[selected].sum() == max(
        counts @ values for counts in candidates if counts @ sizes <= 12
    )


def test_sequences_contain_every_document_piece_intact(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    corpus = [*enumerate(texts), (None, "no id"), *[(500, "the same row")] * 40]
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    reference_tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in corpus:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        starts = range(0, len(ids), 64)
        expected.update(
            (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in starts
        )

    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, corpus), path, 64), 64
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert (
        Counter((row.doc_id, row.piece, row.start, bytes(row.ids)) for row in pieces)
        == expected
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= best_fit_decreasing([row.length for row in pieces], 64)
    assert all(len(row.ids) == 4 * row.n_tokens <= 4 * 64 for row in sequences.values())
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)
    for row in pieces:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


def test_empty_table(spark):
    pieces = tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    assert pack_pieces(pieces).collect() == []


def test_preserves_extra_columns(spark):
    schema = "length LONG, row STRING, rank INT, offset STRING"
    pieces = make_df(spark, [(3, "a", None, "old"), (5, "b", 7, "old")], schema)
    assert sorted(pack_pieces(pieces, 8).collect()) == [
        (3, "a", None, 0, 5),
        (5, "b", 7, 0, 0),
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 8"):
        pack_pieces(make_df(spark, [(length,)], "length LONG"), 8)
