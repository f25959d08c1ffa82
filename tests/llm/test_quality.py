import math
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbclock.llm.quality import (
    js_distance,
    evaluate_quality,
    build_language_references,
)
from kerbclock.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (n, generate_prose(n, 400, lang), lang)
        for lang in ("en", "de")
        for n in range(20)
    ]
    # A third of the English documents are copies of the same low-quality text.
    rows += [(n, "$$$ ### " * 20, "en") for n in range(10)]
    return build_language_references(
        make_documents(spark, [*rows, (0, generate_prose(0, 400), "rare")])
    )


@pytest.mark.parametrize(
    "one, other, distance",
    [
        ([0.2, 0.8], [0.2, 0.8], 0.0),
        ([1.0, 0.0, 0.0], [0.0, 1.0, 0.0], 1.0),
        ([1.0, 0.0], [0.5, 0.5], math.sqrt(1.5 - 0.75 * math.log2(3))),
    ],
)
def test_js_distance_matches_known_values(spark, one, other, distance):
    (actual,) = spark.range(1).select(js_distance(F.lit(one), F.lit(other))).first()
    assert actual == pytest.approx(distance)


def test_references_are_per_language_and_robust_to_outliers(references):
    by_language = {row.lang: row for row in references.collect()}
    assert by_language.keys() == {"en", "de"}
    assert (by_language["en"].words[0], by_language["de"].words[0]) == ("the", "der")
    assert by_language["en"].class_shares == pytest.approx(
        by_language["de"].class_shares, abs=0.01
    )


def test_rejects_low_quality_text_with_expected_reason(spark, references):
    clean = generate_prose("clean", 300)
    cases = [
        (clean, "en", None),
        (generate_prose("clean", 300, "de"), "de", None),
        (generate_prose("short", 20), "en", None),
        (generate_prose("short", 19), "en", "too_short"),
        (f"{clean} {clean}", "en", "repetitive"),
        (clean.upper(), "en", "odd_characters"),
        (clean.replace(" ", " | "), "en", "odd_characters"),
        (clean, "de", "odd_words"),
        (" ".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "en", None),
        (clean.upper(), None, "odd_characters"),
        (clean.upper(), "rare", "odd_characters"),
    ]
    rows = [(n, text, lang) for n, (text, lang, _) in enumerate(cases)]
    result = collect_by_id(evaluate_quality(make_documents(spark, rows), references))
    for doc_id, (*_, reason) in enumerate(cases):
        assert (result[doc_id].reason, result[doc_id].kept) == (reason, reason is None)


@pytest.mark.parametrize("corpus_lang", ["en", None])
def test_rejects_corrupted_text_but_keeps_prose_without_language_reference(
    spark, corpus_lang
):
    # Synthetic data: prose, the same prose mapped to two caseless scripts, and corrupted copies.
    clean = generate_prose("clean", 300, "de")
    hebrew = re.sub(r"\w", lambda match: chr(0x5D0 + ord(match[0]) % 27), clean)
    han = re.sub(r"\w ?", lambda match: chr(0x4E00 + ord(match[0][0])), clean)
    corrupted = [clean.upper(), clean.replace(" ", " | "), hebrew.replace(" ", " | ")]
    cases = [
        (text, lang)
        for text in (clean, hebrew, han, *corrupted)
        for lang in (None, "rare")
    ]
    rows = [(n, *case) for n, case in enumerate(cases)]
    rows += [(100 + n, generate_prose(n, 400), corpus_lang) for n in range(30)]
    result = collect_by_id(evaluate_quality(make_documents(spark, rows)))
    for doc_id, (text, _) in enumerate(cases):
        assert result[doc_id].reason == (
            "odd_characters" if text in corrupted else None
        )
        assert result[doc_id].class_distance is not None


def test_base_metrics_match_reference_on_edge_cases(spark, references):
    nine_words = "a b c d e f g h i"
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join("x" * n) for n in (7, 8, 9, 10)),
        *(f"{nine_words} {generate_prose(1, n)} {nine_words}" for n in (41, 42)),
        "same\nsame \nsame\n\n\n \n \nSame\nsame\r",
        f"{nine_words} {generate_prose('long', 100_000)} {nine_words[2:]}",
    ]
    result = collect_by_id(evaluate_quality(make_documents(spark, texts), references))
    for doc_id, text in enumerate(texts):
        assert tuple(
            result[doc_id][name] for name in BASE_METRIC_COLUMNS
        ) == reference_metrics(text)


def test_query_matches_reference_metrics_and_quality_labels(
    spark, corpus_dir, corpus_texts
):
    result = collect_by_id(quality_verdicts(spark, corpus_dir))
    for doc_id, text in corpus_texts.items():
        assert tuple(
            result[doc_id][name] for name in BASE_METRIC_COLUMNS
        ) == reference_metrics(text)
    labels = spark.read.parquet(str(Path(corpus_dir, "labels.parquet"))).collect()
    high_quality = [result[row.doc_id] for row in labels if row.quality]
    low_quality = [result[row.doc_id] for row in labels if not row.quality]
    assert all(row.kept or row.base_failed for row in high_quality)
    assert sum(row.kept for row in low_quality) < 0.05 * len(low_quality)
