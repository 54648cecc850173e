"""Tests for the predefined corpus queries on the generated tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from creditloom.llm import queries
from creditloom.llm.inputs import WORD_TOKENIZER, resolve_tokenizer_path
from tests.comparison import assert_matches_sql, rows

WITH_SQL = {
    queries.exact_duplicate_groups: queries.EXACT_DUPLICATE_GROUPS_SQL,
    queries.repeated_line_report: queries.REPEATED_LINE_REPORT_SQL,
    queries.near_duplicate_components: queries.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.repeated_passage_report: queries.REPEATED_PASSAGE_REPORT_SQL,
}


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return (
        pd.read_parquet(f"{folder}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), WITH_SQL[query], folder)


def test_token_counts_and_pieces_match_reference_tokenizer(spark, folder, texts):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    ids_by_doc = texts.map(
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert rows(queries.document_token_counts(spark, folder)) == [
        (doc_id, len(texts[doc_id].encode()), len(token_ids), len(token_ids) > 2048)
        for doc_id, token_ids in ids_by_doc.items()
    ]
    pieces = queries.packed_pieces(spark, folder).toPandas()
    for piece in pieces.itertuples():
        token_ids = np.array([*ids_by_doc[piece.doc_id], 1], "<u4")[piece.start :][
            : piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(token_ids)
    total_tokens = ids_by_doc.map(len).sum() + len(ids_by_doc)
    assert (
        pieces.length.sum() == total_tokens
        and pieces.sequence_id.nunique() <= total_tokens / 4096 + 2
    )


def test_byte_bpe_round_trip_is_lossless(spark, folder, texts):
    digests = queries.byte_bpe_round_trip(spark, folder).select(
        "doc_id", "decoded_sha256"
    )
    assert rows(digests) == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in texts.items()
    ]


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_classifier_accuracy_on_held_out_labels(
    spark, data_root, query, label, fold, folds
):
    large_data_dir = str(data_root / "sf0.1")
    scores = query(spark, large_data_dir).toPandas()
    held_out = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores.doc_id
    ]
    assert scores.held_out.tolist() == held_out
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    eval_pdf = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_data_dir}/labels.parquet")
    )
    assert (eval_pdf.predicted == eval_pdf[label]).groupby(
        eval_pdf[label]
    ).mean().min() > 0.88
    assert (eval_pdf.predicted == eval_pdf[label]).mean() > 0.97


def test_nearest_neighbours_recall_against_brute_force(spark, folder):
    vectors = (
        pd.read_parquet(f"{folder}/embeddings.parquet").set_index("vec_id").embedding
    )
    matrix = pd.DataFrame(np.stack(vectors).astype(float), vectors.index)
    neighbour_ids = (
        queries.nearest_neighbours(spark, folder)
        .toPandas()
        .groupby("query_id")
        .vec_id.agg(set)
    )
    recalls = [
        len(
            neighbour_ids[query_id]
            & set((matrix @ matrix.loc[query_id]).drop(query_id).nlargest(20).index)
        )
        / 20
        for query_id in matrix.index[matrix.index % 20 == 0]
    ]
    assert len(neighbour_ids) == len(recalls) and np.mean(recalls) >= 0.9
