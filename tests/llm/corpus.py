"""Helpers for building synthetic test documents."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kerbclock.llm.tables import CORPUS_TABLES

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from".split(),
    "de": "der die und den von zu das mit sich des für auf ist im dem nicht ein eine als".split(),
}
_SYLLABLES = "ba ko ri mu sel tan vor lin que dra pé zo nu wis har gem".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "MiXed CASE, Ünïcödé ΣΟΦΌΣ İ ß ﬁ 漢字かな 😀👍🏽 é \xa0nbsp line\x1funit\0nul",
    "\n\nlines\r\n\n  and\ttabs \n",
]
# Names that collide, case-insensitively, with the operators' output or intermediate columns.
CLASHING_NAMES = (
    "result Key found numbers reference col pos id other document count kept n_words score "
    "n_tokens clean_text spans matches token_ids word"
).split()


def generate_prose(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate one line of sentences mixing synthetic words with the language's common words."""
    rng = random.Random(str(seed))
    common_words = COMMON_WORDS[lang]
    weights = [1 / rank for rank in range(1, len(common_words) + 1)]
    words = [
        (
            rng.choices(common_words, weights)[0]
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[i : i + 12]) for i in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def mutate_text(text: str, seed: object, n_changes: int) -> str:
    """Replace ``n_changes`` words with random words that occur nowhere else."""
    words = text.split(" ")
    for i in random.Random(str(seed)).sample(range(len(words)), n_changes):
        words[i] = "".join(random.Random(f"{seed} {i}").choices("bcdfghjklm", k=9))
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: Iterable[str | None | tuple]
) -> DataFrame:
    """Build documents from texts (numbered from 0), (doc_id, text) or (doc_id, text, lang)."""
    rows = []
    for index, entry in enumerate(texts):
        doc_id, text, lang, *_ = (
            *(entry if isinstance(entry, tuple) else (index, entry)),
            "en",
        )
        rows.append((doc_id, text, lang, None, None if text is None else len(text)))
    return spark.createDataFrame(rows, CORPUS_TABLES["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CLASHING_NAMES, "odd.name"]}
    )


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in df.collect()}
