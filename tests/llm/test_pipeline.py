"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditloom.llm.inputs import read_table
from tests.comparison import rows
from tests.llm.corpora import documents, replace_random_words, generate_text
from tests.samples import make_df

FOOTER = "subscribe to our newsletter"
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(100)} | {
    100: None,
    101: "",
    None: "no id",
}
CLEAN_DOCS[1] += f"\n{FOOTER}"
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 30)} nitwit and dunce"
    for doc_id in range(200, 220)
}
INJECTED_DOCS = {
    300: f"{generate_text(300, 40)}\n{FOOTER.upper()}",
    301: CLEAN_DOCS[2],
    302: replace_random_words(CLEAN_DOCS[3], 0, 1),
    303: f"{generate_text(303, 80)} start\n{' '.join(CLEAN_DOCS[4].split()[10:70])} end",
}
EXPECTED_TRIMMED_DOCS = {
    300: generate_text(300, 40),
    303: f"{generate_text(303, 80)} start\nend",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    docs = documents(spark, [*texts.items(), (5, CLEAN_DOCS[5])]).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    labels = make_df(
        spark,
        [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in texts],
        "doc_id LONG, toxic INT",
    )
    labels.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def output(spark, folder, tmp_path_factory):
    output = tmp_path_factory.mktemp("stages")
    corpus_pipeline.run_with_checkpoints(spark, folder, str(output))
    return output


def test_each_stage_removes_only_its_injected_case(spark, folder, output):
    input_dtypes = read_table(spark, folder, "documents").dtypes
    remaining_ids = {*CLEAN_DOCS, *TOXIC_DOCS, *INJECTED_DOCS}
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_DOCS, [301], [302], []]
    ):
        docs = spark.read.parquet(str(output / stage_name))
        remaining_ids -= set(removed_ids)
        assert (
            docs.dtypes == input_dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    assert {
        row.doc_id: (row.text, row.n_chars, row.n_dropped) for row in docs.collect()
    } == {
        doc_id: (text, None if text is None else len(text), "extra")
        for doc_id, text in (CLEAN_DOCS | EXPECTED_TRIMMED_DOCS).items()
    }


def test_rerun_skips_checkpointed_stages(spark, folder, output):
    files = sorted(output.rglob("*"))
    corpus_pipeline.run_with_checkpoints(spark, folder, str(output))
    assert sorted(output.rglob("*")) == files


def test_run_packs_retained_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert rows(pieces.select("doc_id")) == [
        (None,),
        *((n,) for n in [*range(102), 300, 303]),
    ]
    assert pieces.filter(
        "offset + length > 4096 OR octet_length(ids) != 4 * length"
    ).isEmpty()


def test_stages_accept_an_empty_table(spark, folder):
    empty_df = read_table(spark, folder, "documents").filter("false")
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
