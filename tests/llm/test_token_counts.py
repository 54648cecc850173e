"""Tests for prefix token counts, validated against the tokenizers library on every prefix."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditloom.llm.inputs import WORD_TOKENIZER, resolve_tokenizer_path
from creditloom.llm.token_counts import (
    max_prefix_length,
    count_tokens,
    count_prefix_tokens,
    truncate,
)
from creditloom.llm.word_tokenizer import WordTokenizer
from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [*"aelrstvdm'.!<|> \n1İΣé̸́\xa0", "<|endoftext|>", "the", "ing", "🙂"]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def ours(path):
    return WordTokenizer(path)


@pytest.fixture(scope="module")
def ids_of(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def assert_matches_reference_tokenizer(tokenizer, reference_encode, texts):
    ids, id_offsets = tokenizer.encode(texts)
    assert [text_ids.tolist() for text_ids in np.split(ids, id_offsets[1:-1])] == list(
        map(reference_encode, texts)
    )
    composed_texts = list(map(tokenizer.compose, texts))
    deltas, offsets = tokenizer.count_steps(composed_texts)
    for text, text_deltas in zip(composed_texts, np.split(deltas, offsets[1:-1])):
        assert text_deltas.cumsum().tolist() == [
            len(reference_encode(text[:end])) for end in range(len(text) + 1)
        ]


def test_prefix_counts_match_reference_on_edge_case_and_typical_texts(ours, ids_of):
    assert_matches_reference_tokenizer(
        ours, ids_of, [*EDGE_CASE_TEXTS[1:], generate_text(0, 120)]
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_prefix_counts_match_reference_on_random_texts(ours, ids_of, texts):
    assert_matches_reference_tokenizer(ours, ids_of, texts)


def test_counts_every_row_without_truncation(spark, path, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        generate_text(2, 5_000).replace(" ", "").replace(".", ""),
    ]
    corpus = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    counts_df = count_tokens(documents(spark, corpus), path).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    assert rows(counts_df) == [
        (doc_id, len((text or "").encode()), len(ids_of(text)))
        for doc_id, text in corpus
    ]


def test_saved_counts_support_token_budget_queries(spark, path, ids_of, tmp_path):
    corpus = list(enumerate([*EDGE_CASE_TEXTS, generate_text(3, 30)]))
    count_tokens(documents(spark, corpus), path).write.parquet(
        str(tmp_path / "counted")
    )
    result_df = truncate(
        spark.read.parquet(str(tmp_path / "counted")), F.col("doc_id")
    ).select(
        "doc_id",
        "counted_text",
        "truncated_text",
        count_prefix_tokens(9),
        max_prefix_length(-1),
    )
    for (
        budget,
        text,
        truncated,
        prefix_count,
        negative_budget_length,
    ) in result_df.collect():
        valid_lengths = [
            end for end in range(len(text) + 1) if len(ids_of(text[:end])) <= budget
        ]
        assert truncated == text[: max(valid_lengths)]
        assert (prefix_count, negative_budget_length) == (len(ids_of(text[:9])), None)


def test_empty_table(spark, path):
    assert count_tokens(documents(spark, []), path).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a lower-casing BPE tokenizer"):
        WordTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))
