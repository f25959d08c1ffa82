"""Document quality filtering by divergence from a language reference, using only Spark built-ins.

Each document has two histograms: one of character classes, and one of its language's most frequent
words plus a bucket for all other words. Each is compared with the language's reference distribution
by Jensen-Shannon distance, which ranges from 0 to 1. Short texts diverge through sampling noise, so
each check has a minimum length. Two base rules apply first and reject short or repetitive texts.

Character class distributions are similar across languages, unlike word distributions, so a document
whose language has no reference falls back to the nearest available class distribution.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.frames import evaluate_once
from kerbclock.llm.columns import (
    let,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    split_on_whitespace,
)
from kerbclock.sources.scratch import materialize_lookup_table, materialize

REPEAT_WINDOW = 8
# Classes other than lowercase letters and whitespace, which make up most of a text.
_RARER_CLASSES = {
    "upper": r"\p{Lu}\p{Lt}",
    "caseless": r"\p{Lo}\p{Lm}\p{M}",
    "digit": r"\p{N}",
    "pause": ".,;:",
    "symbol": "#*$%&|<>",
}
CHARACTER_CLASSES = ("lower", "space", *_RARER_CLASSES, "other")
# The classes that make up plain text. Their proportions depend on the script.
_PLAIN_CLASSES = ("lower", "space", "caseless")
_MIN_DOCUMENTS = 10


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum distance from the reference for a histogram of at least ``min_length`` observations.

    Sampling noise adds a term roughly proportional to ``1 / length`` to the squared distance, so
    the squared threshold is raised by ``noise / length``.
    """

    distance: float
    noise: float
    min_length: int

    def exceeded(self, distance: Column, length: Column) -> Column:
        threshold = F.sqrt(self.distance**2 + F.try_divide(F.lit(self.noise), length))
        return (length >= self.min_length) & (distance > threshold)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeat_percent: int = 30
    classes: DistanceThreshold = DistanceThreshold(
        distance=0.18, noise=18.0, min_length=200
    )
    words: DistanceThreshold = DistanceThreshold(
        distance=0.29, noise=3.0, min_length=30
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalise_histogram(counts: Column) -> Column:
    """Scale a histogram to sum to 1. An all-zero histogram yields null elements."""

    def normalise(values: Column) -> Column:
        return let(
            _array_sum(values),
            lambda n: F.transform(values, lambda v: F.try_divide(v, n)),
        )

    return let(counts, normalise)


def js_distance(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two probability arrays."""

    def divergence(p: Column, q: Column) -> Column:
        return (
            sum(
                F.when(x == 0, 0.0).otherwise(x * F.log2(2 * x / (p + q)))
                for x in (p, q)
            )
            / 2
        )

    return F.sqrt(F.abs(_array_sum(F.zip_with(left, right, divergence))))


def _count_char_classes(text: Column) -> Column:
    """Count the code points in each of ``CHARACTER_CLASSES``."""

    def build_histogram(remainder: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return F.length(F.regexp_replace(remainder, f"[^{pattern}]+", ""))

        known_chars = "".join([*_RARER_CLASSES.values(), r"\x09-\x0D"])
        return let(
            F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))),
            lambda n_spaces: F.array(
                F.length(text) - F.length(remainder) - n_spaces,
                n_spaces + count_matches(r"\x09-\x0D"),
                *map(count_matches, _RARER_CLASSES.values()),
                F.length(F.regexp_replace(remainder, f"[{known_chars}]+", "")),
            ),
        )

    return let(F.regexp_replace(text, r"[\p{Ll} ]+", ""), build_histogram)


def _word_counts(words: Column, vocab: Column) -> Column:
    """Return the count of each ``vocab`` word, followed by the out-of-vocabulary count."""

    def build_histogram(hits: Column) -> Column:
        counts = F.transform(
            vocab, lambda word: F.size(hits) - F.size(F.array_remove(hits, word))
        )
        return F.concat(counts, F.array(F.size(words) - F.size(hits)))

    def filter_to_vocab(max_bytes: Column) -> Column:
        return F.filter(
            words,
            lambda word: (F.octet_length(word) <= max_bytes)
            & F.array_contains(vocab, word),
        )

    return let(
        let(F.array_max(F.transform(vocab, F.octet_length)), filter_to_vocab),
        build_histogram,
    )


def _may_have_repeated_ngrams(words: Column) -> Column:
    """Return false if all n-gram hashes are distinct, which guarantees that no n-gram repeats."""

    def combine_hashes(hashes: Column, width: int) -> Column:
        n_pairs = F.size(hashes) - width
        return F.zip_with(
            F.slice(hashes, 1, n_pairs),
            F.slice(hashes, 1 + width, n_pairs),
            lambda left, right: F.shiftleft(left, 4 * width).bitwiseXOR(right),
        )

    word_hashes = F.transform(words, lambda word: F.hash(word).cast("long"))
    bigram_hashes = let(word_hashes, lambda hashes: combine_hashes(hashes, 1))
    four_gram_hashes = let(bigram_hashes, lambda hashes: combine_hashes(hashes, 2))
    eight_gram_hashes = let(four_gram_hashes, lambda hashes: combine_hashes(hashes, 4))
    return let(
        eight_gram_hashes,
        lambda hashes: F.size(F.array_distinct(hashes)) < F.size(hashes),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams to find duplicates."""

    def ngram_at(start: Column) -> Column:
        ngram_words = (words[start + offset] for offset in range(REPEAT_WINDOW))
        return F.struct(
            F.concat_ws(" ", *ngram_words).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, i + step)["words"] for step in (-1, 1)
            )
            return (ngram["words"] == before) | (ngram["words"] == after)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return _array_sum(F.transform(starts, count_new_words))

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), ngram_at)
    exact_count = let(
        let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(_may_have_repeated_ngrams(words), exact_count)
        .otherwise(0)
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _class_medians(texts: DataFrame, *keys: str) -> DataFrame:
    """Return the median share of each class (``medians``) and the text count (``n``) per group."""
    shares = texts.select(
        *keys,
        evaluate_once(_normalise_histogram(_count_char_classes(F.col("text")))).alias(
            "of"
        ),
    )
    # Rounding limits the cardinality, which bounds the exact median's aggregation state.
    medians = [
        F.median(F.round(F.col("of")[i], 4)) for i in range(len(CHARACTER_CLASSES))
    ]
    return shares.groupBy(*keys).agg(
        F.array(medians).alias("medians"), F.count("*").alias("n")
    )


def build_language_references(
    docs: DataFrame, n_top_words: int = 20, min_documents: int = _MIN_DOCUMENTS
) -> DataFrame:
    """Compute ``class_shares``, ``words`` and ``word_shares`` per ``lang`` from all documents.

    Each class share is the median across documents, so it is robust to a minority of low-quality
    texts. Words are counted without normalisation, and frequency ties are broken lexicographically.
    A null language, or one with fewer than ``min_documents`` non-empty texts, gets no reference.
    """
    texts = docs.filter("lang IS NOT NULL AND text != ''").select("lang", "text")
    class_medians = _class_medians(texts, "lang")

    word_counts = texts.select(
        "lang", F.explode(split_on_whitespace(F.col("text"))).alias("word")
    )
    word_counts = materialize(word_counts.groupBy("lang", "word").count())
    # Spark applies the top-k limit within each partition before shuffling for the window.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = word_counts.withColumn("rank", rank).filter(
        F.col("rank") <= n_top_words
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
        "ranked"
    )
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    n_other_words = F.col("n_words") - _array_sum(F.col("ranked.count"))

    joined = (
        top_words.groupBy("lang")
        .agg(ranked)
        .join(totals, "lang")
        .join(class_medians, "lang")
    )
    references = joined.filter(F.col("n") >= min_documents).select(
        "lang",
        _normalise_histogram(F.col("medians")).alias("class_shares"),
        F.col("ranked.word").alias("words"),
        _normalise_histogram(F.concat("ranked.count", F.array(n_other_words))).alias(
            "word_shares"
        ),
    )
    return materialize_lookup_table(references.hint("rebalance"))


def _build_fallback_references(docs: DataFrame, references: DataFrame) -> DataFrame:
    """Collect all reference class shares into one row, using corpus-wide shares if none exist."""
    if references.isEmpty():
        pooled = _class_medians(docs.filter("text != ''")).filter(
            F.col("n") >= _MIN_DOCUMENTS
        )
        references = materialize(
            pooled.select(_normalise_histogram(F.col("medians")).alias("class_shares"))
        )
    return references.agg(F.collect_list("class_shares"))


def _nearest_distance(shares: Column, fallbacks: Column) -> Column:
    """Return the distance from the class shares to the nearest fallback reference.

    A script without case, and possibly without spaces, does not indicate low quality. If only one
    side uses such a script, the plain-text classes are merged before comparing.
    """
    class_index = {name: i for i, name in enumerate(CHARACTER_CLASSES)}

    def merge_plain(histogram: Column) -> Column:
        rest = (
            histogram[i]
            for name, i in class_index.items()
            if name not in _PLAIN_CLASSES
        )
        return F.array(
            sum(histogram[class_index[name]] for name in _PLAIN_CLASSES), *rest
        )

    def is_caseless(histogram: Column) -> Column:
        return histogram[class_index["caseless"]] > histogram[class_index["lower"]]

    def distance_to(other: Column) -> Column:
        direct = F.when(
            is_caseless(shares) == is_caseless(other), js_distance(shares, other)
        )
        return direct.otherwise(js_distance(merge_plain(shares), merge_plain(other)))

    return F.array_min(F.transform(fallbacks, distance_to))


def _compute_quality_metrics(
    text: Column, reference: Column, fallbacks: Column
) -> Column:
    def class_distance(shares: Column) -> Column:
        reference_distance = js_distance(shares, reference["class_shares"])
        return F.coalesce(reference_distance, _nearest_distance(shares, fallbacks))

    def build_metrics(words: Column, class_counts: Column) -> Column:
        count_by_class = {
            name: class_counts[i] for i, name in enumerate(CHARACTER_CLASSES)
        }
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - count_by_class["space"],
            "n_symbols": count_by_class["symbol"],
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        word_shares = _normalise_histogram(_word_counts(words, reference["words"]))
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            let(_normalise_histogram(class_counts), class_distance).alias(
                "class_distance"
            ),
            js_distance(word_shares, reference["word_shares"]).alias("word_distance"),
        )

    return let(
        split_on_whitespace(text),
        lambda w: let(_count_char_classes(text), lambda c: build_metrics(w, c)),
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and the first rejection ``reason`` to each document.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line), ``n_repeat_words`` (words covered by repeated 8-grams),
    ``base_failed``, ``class_distance`` and ``word_distance``.

    ``references`` come from :func:`build_language_references` and are built from ``docs`` by
    default. A document whose ``lang`` is null or has no reference gets its ``class_distance`` from
    the nearest reference, and a null ``word_distance``. If there are no references, corpus-wide
    class shares are used, provided there are at least ten non-empty texts. A null or empty text has
    no words and fails the base rules. Each row is evaluated in full, regardless of its id. A
    distance equal to its threshold passes.
    """
    references = build_language_references(docs) if references is None else references
    reference_col = unique_column_name(docs, "reference")
    fallback_col = unique_column_name(docs, "stand_ins")
    reference_structs = references.select(F.struct("*").alias(reference_col))
    joined = docs.join(
        reference_structs, F.col("lang") == F.col(reference_col)["lang"], "left"
    )
    fallbacks = F.broadcast(
        _build_fallback_references(docs, references).toDF(fallback_col)
    )
    joined = joined.join(fallbacks, F.isnull(reference_col), "left")
    metrics = _compute_quality_metrics(
        text_or_empty(), F.col(reference_col), F.col(fallback_col)
    )
    with_metrics = with_struct_fields(joined, metrics).drop(reference_col, fallback_col)

    n_words = F.col("n_words")
    too_short = n_words < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    reason = (
        F.when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(
            rules.classes.exceeded(F.col("class_distance"), F.length("text")),
            "odd_characters",
        )
        .when(rules.words.exceeded(F.col("word_distance"), n_words), "odd_words")
    )
    return with_metrics.withColumns(
        {
            "base_failed": too_short | repetitive,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )
