"""Tests for the lexicon automaton and toxicity scoring. All abusive text is synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import toxicity_fit
from creditloom.llm.lexicon import LexiconAutomaton, allowed_edits
from creditloom.llm.toxicity import (
    ToxicityScanner,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from creditloom.llm.toxicity_fit import fit_toxicity_model
from tests.comparison import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.samples import make_df

HANDCRAFTED_MODEL = ToxicityModel({"idiot": 0.95, "worthless": 0.95, "dolt*": 0.95})
INSULTS = ["nitwit", "dunce", "numbskull", "oafish", "oafiest", "oafily"]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def scores(model: ToxicityModel, *texts: str) -> list[float]:
    return ToxicityScanner(model).scores(pa.array(texts)).tolist()


@settings(deadline=None)
@given(
    st.sets(
        st.builds(
            str.__add__, st.text("ab", min_size=3, max_size=12), st.sampled_from("* ")
        )
    ),
    st.lists(st.text("abc", min_size=1, max_size=13)),
)
def test_automaton_finds_closest_term_within_edit_limit(raw_terms, words):
    terms = [term.strip() for term in raw_terms]
    automaton = LexiconAutomaton(terms)
    for word in words + [term.strip("*")[1:] + "c" for term in terms]:
        prefixes = [word[:end] for end in range(1, len(word) + 1)]
        distances = [
            (edit_distance(term.strip("*"), candidate), term)
            for term in terms
            for candidate in (prefixes if term.endswith("*") else [word])
        ]
        matches = [
            (distance, term)
            for distance, term in distances
            if distance <= allowed_edits(term)
        ]
        assert automaton.match(word) == min(matches, default=None)


@pytest.mark.parametrize(
    "word", ["IDIOT!!!", "id1ot", "idiiot", "id*ot", "w0rthles", "doltish"]
)
def test_detects_misspellings_and_prefix_matches(word):
    assert scores(HANDCRAFTED_MODEL, f"what an {word} that is")[0] >= 0.3


def test_quoted_terms_score_below_threshold():
    addressed, plain, reported, quoted, cited, clean = scores(
        HANDCRAFTED_MODEL,
        "you are an idiot",
        'the "new" manager is an idiot, "really"',
        "somebody called him an idiot",
        'the sign read "go home, idiot" in red',
        "the word “idiot” was struck from the record",
        "nothing to see",
    )
    assert addressed > plain > reported >= 0.3 > quoted > cited > clean == 0


@pytest.fixture(scope="module")
def corpus():
    rng, labelled = random.Random(0), []
    for doc_id in range(600):
        words = generate_text(doc_id, 60).split()
        is_toxic = doc_id % 6 == 0
        for word in (
            rng.choices(INSULTS, k=2) if is_toxic else ["dance"] * (doc_id % 5 == 0)
        ):
            words.insert(rng.randrange(len(words)), word)
        labelled.append((doc_id, " ".join(words), int(is_toxic)))
    duplicated_text = "a dunce from zanzibar " + generate_text(-1, 200)
    return labelled + [
        (1000 + 4 * n + 1, replace_random_words(duplicated_text, n, 1), 1)
        for n in range(40)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    train_labels = [(doc_id, label) for doc_id, _, label in corpus if doc_id % 4]
    train_labels += [*train_labels[:9], (None, 1), (1, None), (2, 7)]
    labels = make_df(spark, train_labels, "doc_id LONG, toxic INT")
    return fit_toxicity_model(documents(spark, corpus + corpus[:9]), labels)


def test_learned_lexicon_classifies_held_out_documents(spark, corpus, model):
    scored = score_toxicity(documents(spark, corpus), model).select(
        "doc_id", "predicted"
    )
    assert rows(scored) == [(doc_id, label) for doc_id, _, label in corpus]


def test_look_alikes_and_benign_words_from_near_duplicates_are_not_flagged(model):
    assert model.look_alikes["dunce"] == ["dance"]
    look_alike_score, benign_score, misspelling_score = scores(
        model, "let us dance", "to zanzibar", "you numbskul"
    )
    assert max(look_alike_score, benign_score) < 0.3 <= misspelling_score


def generate_gibberish(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghjklmpqrvwxz", k=9)) for _ in range(num_words)
    )


def fitted(spark, toxic_texts: list[str]) -> ToxicityModel:
    labelled = [(doc_id, generate_text(doc_id, 30), 0) for doc_id in range(300)]
    labelled += [
        (doc_id, text, 1) for doc_id, text in enumerate(toxic_texts, start=300)
    ]
    labels = make_df(
        spark,
        [(doc_id, label) for doc_id, _, label in labelled],
        "doc_id LONG, toxic INT",
    )
    return fit_toxicity_model(documents(spark, labelled), labels)


def test_learns_term_despite_long_duplicated_texts(spark):
    # Synthetic data: two texts of random letters, with 12,000 words and stems each.
    duplicated_texts = [generate_gibberish(1, 2_000), generate_gibberish(2, 2_000)] * 15
    model = fitted(
        spark, duplicated_texts + [f"{generate_text(n, 30)} nitwit" for n in range(10)]
    )
    assert (
        list(model.strengths) == ["nitwit"] and scores(model, "what a nitwit")[0] >= 0.3
    )


def test_considers_all_candidate_terms_per_example(spark):
    # Synthetic data: the random letters add 300 candidates with higher support than the term.
    texts = [
        f"{generate_text(n, 300)} {generate_gibberish(3, 50)}" + " nitwit" * (n < 16)
        for n in range(24)
    ]
    assert "nitwit" in fitted(spark, texts).strengths


def test_distributed_fit_matches_in_memory_fit(spark, monkeypatch):
    texts = [
        f"{generate_text(n, 30)} {INSULTS[3 + n % 3]}" + " nitwit" * (n % 2)
        for n in range(30)
    ]
    texts += texts[:2] * 6
    in_memory_model = fitted(spark, texts)
    assert {"oafi*", "nitwit"} <= set(in_memory_model.strengths)
    monkeypatch.setattr(toxicity_fit, "LOCAL_PAIRS", 1)
    assert fitted(spark, texts) == in_memory_model


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "lexicon.json"))
    assert ToxicityModel.load(spark, str(tmp_path / "lexicon.json")) == model


def test_edge_case_rows_are_scored_on_full_text(spark):
    clean_rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
    ]
    docs = documents(
        spark,
        [*clean_rows, (None, "idiot"), (60, generate_text(0, 100_000) + " idiot")],
    )
    filtered_df = drop_toxic(docs, HANDCRAFTED_MODEL)
    assert rows(filtered_df.select("doc_id", "text", "score")) == [
        (*row, "extra") for row in clean_rows
    ]


@pytest.mark.parametrize(
    "labelled", [[], [(1, None, 0), (2, "", 1)], [(1, "a b", 1), (2, "a b", 1)]]
)
def test_falls_back_to_known_terms_without_usable_training_data(spark, labelled):
    docs = documents(spark, labelled)
    labels = make_df(spark, labelled, "doc_id LONG, text STRING, toxic INT")
    model = fit_toxicity_model(docs, labels, known_terms={"idiot": 0.9})
    assert model.strengths == {"idiot": 0.9} and scores(model, "idiot")[0] > 0.3
    assert rows(score_toxicity(docs, model).select("predicted")) == [(0,)] * len(
        labelled
    )
