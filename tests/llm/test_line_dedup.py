"""Tests for line deduplication, checked against a sequential reference implementation."""

from creditloom.llm import line_dedup
from creditloom.llm.line_dedup import dedup_lines, build_keep_bitmaps, decode_bitmap
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_corpus_with_duplicates


def test_keeps_duplicate_lines_only_in_first_document(spark, as_if_large):
    corpus = make_corpus_with_duplicates()
    expected = brute_force.flag_kept_lines(corpus)
    result = dedup_lines(documents(spark, corpus)).collect()
    assert sorted(row.doc_id for row in result) == sorted(expected)
    for row in result:
        keep_flags = [keep for _, keep in expected[row.doc_id]]
        assert row.text == "\n".join(
            line for line, keep in expected[row.doc_id] if keep
        )
        assert (row.n_lines, row.n_dropped) == (
            len(keep_flags),
            keep_flags.count(False),
        )
        assert decode_bitmap(row.keep_bitmap, row.n_lines).tolist() == keep_flags
        assert row["doc.id"] == row["hash"] == "extra"


def test_deduplicates_skewed_line_spanning_all_range_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(line_dedup, "SAMPLES_PER_RANGE", 8)
    corpus = [
        (doc_id, "the same long line\nTHE SAME LONG LINE") for doc_id in range(-50, 150)
    ]
    result_df = dedup_lines(documents(spark, corpus)).select("doc_id", "n_dropped")
    assert rows(result_df) == [(doc_id, 2 * (doc_id > -50)) for doc_id, _ in corpus]


def test_keep_bitmap_is_compact_for_long_documents(spark):
    corpus = [
        (1, "a repeated line"),
        (2, "x\n" * 50_000 + "a repeated line\n" * 50_000),
    ]
    ((doc_id, bitmap),) = build_keep_bitmaps(documents(spark, corpus)).collect()
    assert doc_id == 2 and len(bitmap) == 6


def test_handles_duplicate_and_null_ids(spark):
    line = "a line of some length"
    corpus = [
        (1, line),
        (1, line),
        (2, "a"),
        (2, f"b\n{line}"),
        (None, line),
        (None, None),
    ]
    result_df = dedup_lines(documents(spark, corpus)).select("doc_id", "text")
    assert rows(result_df) == [(None, ""), (None, line), (1, line), (2, "b")]


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
