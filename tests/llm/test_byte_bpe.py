"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import subprocess
import sys
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from creditloom.llm import byte_bpe
from creditloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode,
    encode,
    encode_word,
    read_ranks,
)
from creditloom.llm.inputs import BYTE_RANKS, resolve_tokenizer_path
from creditloom.llm.word_splitter import WordSplitter
from tests.llm.corpora import documents, make_corpus_with_duplicates
from tests.samples import make_df


def load_tiktoken_encoding(
    path: str, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = read_ranks(path)
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def unsplit():
    return load_tiktoken_encoding(resolve_tokenizer_path(BYTE_RANKS), "(?s).+")


@settings(deadline=None)
@given(st.text(min_size=1) | st.text("aeth n!", min_size=1))
def test_encode_word_applies_merges_in_rank_order(ranks, unsplit, word):
    assert encode_word(word.encode(), ranks) == unsplit.encode_ordinary(word)


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, as_if_large, name):
    corpus = [
        *make_corpus_with_duplicates(),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (8, "xy" * 20_000),
    ]
    path = resolve_tokenizer_path(name)
    reference_encode = load_tiktoken_encoding(path).encode_ordinary
    result = decode(
        encode(documents(spark, corpus), path, block_bytes=2_000), path
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.token_ids), bytes(row.decoded)) for row in result
    ) == (
        Counter(
            (doc_id, tuple(reference_encode(text or "")), (text or "").encode())
            for doc_id, text in corpus
        )
    )


def test_word_splitter_matches_tiktoken_for_every_code_point():
    # This vocabulary merges a letter, digit or symbol with any byte after it in the same word.
    tokens = [
        bytes([*prefix, byte])
        for prefix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoding, presplit_encoding = (
        tiktoken.Encoding(
            "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (SPLIT_PATTERN, "[^\0]+")
    )
    characters = map(chr, [*range(1, 0xD800), *range(0xE000, 0x110000)])
    texts = [
        "".join(f"a{c}1{c}!{c}" for c in chunk) for chunk in batched(characters, 1024)
    ]
    for text, words in zip(
        texts, WordSplitter(SPLIT_PATTERN).split(pa.array(texts)), strict=True
    ):
        assert presplit_encoding.encode_ordinary(
            "\0".join(words)
        ) == reference_encoding.encode_ordinary(text)


def test_encodes_letters_from_recent_unicode_version(spark):
    path = resolve_tokenizer_path(BYTE_RANKS)
    text = "x\ua7ce's \U00011de0'll \U000323b0'd"
    encoded_df = encode(documents(spark, [(1, text)]), path)
    assert encoded_df.collect() == [
        (1, load_tiktoken_encoding(path).encode_ordinary(text))
    ]


def test_word_splitter_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['creditloom'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(WordSplitter(SPLIT_PATTERN))
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)


def test_each_distinct_word_is_encoded_once_across_blocks(ranks, monkeypatch):
    encoded_words = []
    monkeypatch.setattr(
        byte_bpe, "encode_word", lambda word, _: encoded_words.append(word) or [0]
    )
    docs = pa.record_batch({"doc_id": [1, 2, 3], "text": [" a b a", " b c", " a c"]})
    exploded = pa.Table.from_batches(
        byte_bpe._split_into_word_buckets(WordSplitter(SPLIT_PATTERN), 1, 1, [docs])
    )
    requests = exploded.filter(exploded["bucket"].is_valid())
    assert sum(map(len, byte_bpe._encode_bucket(ranks, requests.to_batches()))) == 3
    assert encoded_words == [b" a", b" b", b" c"]


def test_layout_round_trips_with_many_distinct_words():
    rng = np.random.default_rng(0)
    positions = np.append(np.arange(100_000), rng.zipf(1.3, 50_000) % 100_000)
    word_order = rng.permutation(100_000)
    layout = byte_bpe._encode_layout(positions, word_order) | {
        "word_counts": [len(positions)]
    }
    assert (word_order[byte_bpe._decode_layout(layout)] == positions).all()


def test_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [
        [ranks[b"a"], ranks[b"\xff"]],
        [],
        None,
        [0, None],
        [-1],
        [],
        [0, 10**6],
    ]
    token_ids_df = make_df(
        spark, enumerate(token_id_lists), "decoded LONG, token_ids ARRAY<INT>"
    ).coalesce(1)
    decoded = [
        row.decoded
        for row in decode(token_ids_df, resolve_tokenizer_path(BYTE_RANKS)).collect()
    ]
    assert decoded == [b"a\xff", b"", None, None, None, b"", None]


@pytest.mark.parametrize("corpus", [[], [(1, None)]])
def test_encode_handles_empty_table_and_null_text(spark, corpus):
    encoded_df = encode(documents(spark, corpus), resolve_tokenizer_path(BYTE_RANKS))
    assert encoded_df.collect() == [(doc_id, []) for doc_id, _ in corpus]
