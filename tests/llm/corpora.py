"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "bucket content count digest doc.id hash keep_bitmap label length n_dropped n_removed offset "
    "parent range rank removed row score sequence_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "One Two",
    "one  two",
    "a\x00b \x1c c\x85d\xa0e f　g",
    "Ünïcödé ÉÀ ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ 漢字かな 한국어 🙂👍🏽",
    "café Ạ̊ 한 Å किताब น้ำ",
    "don't we're I'LL they've 'd ''s !'s 's's 'sand 1's 'r 'l",
    "x<|endoftext|>y .<|startoftext|>'s <|ENDOFTEXT|> <|endoftext|≯ <|endo",
    "12345 ½ ٣٤ 3.14 a1b2",
    "a" * 301 + " " + "ab" * 150 + " " + "!" * 200,
]


def documents(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame with extra columns to expose name collisions."""
    docs_df = make_df(spark, rows, "doc_id LONG, text STRING").repartition(
        num_partitions
    )
    return docs_df.withColumns(
        {name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES}
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with stop words."""
    rng = random.Random(seed)
    syllables = "ba do ki lu me na po ri su ta ve zo".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a"])
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return word + rng.choice(["", "", "", "."])

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(
    text: str, seed: int, num_replacements: int, spare_words: int = 10**9
) -> str:
    """Replace random words in ``text`` with words from a vocabulary of size ``spare_words``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = f"new{rng.randrange(spare_words)}"
    return " ".join(words)


def make_corpus_with_duplicates() -> list[Document]:
    """Build a corpus of exact and near duplicates, shared lines and passages, and edge cases.

    Ids are shuffled. A third of the rows have the same text, and one text is very long.
    """
    rng = random.Random(1)
    lines = [generate_text(seed, rng.choice([1, 2, 6, 25])) for seed in range(40)]
    lines += ["ééééééééé", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", "123456789", "1234567890"]

    def vary_formatting(line: str) -> str:
        return rng.choice([line, line, line.upper(), f" {line}\t\r"])

    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(7, 30) * 4,
        generate_text(8, 30_000) + " " + generate_text(7, 30),
    ]
    texts += [
        "\n".join(map(vary_formatting, rng.choices(lines, k=rng.randint(1, 8))))
        for _ in range(60)
    ]
    for cluster_seed in range(100, 106):
        text = generate_text(cluster_seed, rng.choice([20, 60, 150]))
        for step in range(8):
            texts.append(text := replace_random_words(text, rng.random(), step % 3))
    texts += [
        generate_text(9, 40).replace(" ", rng.choice([" ", "  ", "\t"]))
        for _ in range(70)
    ]
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 10**4), len(texts) - 2)]
    rng.shuffle(doc_ids)
    return list(zip(doc_ids, texts))
