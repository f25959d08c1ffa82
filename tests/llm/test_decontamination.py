from hypothesis import given
from hypothesis import strategies as st

from kerbclock.llm.decontamination import (
    REMOVAL_MARKER,
    MatchThresholds,
    find_contamination,
)
from kerbclock.llm.suffix_automaton import Item, SuffixAutomaton
from kerbclock.llm.tables import CORPUS_TABLES
from tests.llm.corpus import collect_by_id, make_documents, generate_prose
from tests.support.comparison import assert_dataframes_equal

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
word_lists = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def make_benchmark(spark, *items):
    return spark.createDataFrame(list(items), CORPUS_TABLES["benchmark"])


def ngrams(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


@given(
    st.lists(st.tuples(word_lists.filter(len), st.integers(1, 5)), max_size=5),
    word_lists,
)
def test_suffix_automaton_matches_brute_force_search(item_specs, words):
    items = [
        Item(n, item_words, min(width, len(item_words)))
        for n, (item_words, width) in enumerate(item_specs)
    ]
    expected_hits = [
        (item.name, start + offset)
        for item in items
        for start, ngram in enumerate(ngrams(words, item.window))
        if ngram in ngrams(item.words, item.window)
        for offset in range(item.window)
    ]
    match_lengths = [
        width
        for item in items
        for width in range(1, len(words) + 1)
        if set(ngrams(words, width)) & set(ngrams(item.words, width))
    ]
    result = SuffixAutomaton(items).scan(words)
    assert [pos for bounds in result.ranges for pos in range(*bounds)] == sorted(
        {pos for _, pos in expected_hits}
    )
    assert result.names == {name for name, _ in expected_hits}
    assert result.longest == max(match_lengths, default=0)


def test_removes_ten_word_matches_and_full_short_items_ignoring_case_and_punctuation(
    spark,
):
    texts = [
        "Zéro: ONE, two-three four five six\nseven eight nine TEN! The end.",
        "one two three four five six seven eight nine and no more",
        "A short item, and a SHORT item.",
        "Short of an item",
        None,
    ]
    benchmark = make_benchmark(
        spark,
        (2, TWELVE_WORDS),
        (10, TWELVE_WORDS),
        (7, "short item"),
        (8, None),
        (9, "?!"),
    )
    results = collect_by_id(find_contamination(make_documents(spark, texts), benchmark))
    assert results[0].clean_text == f"Zéro: {REMOVAL_MARKER}! The end."
    assert (results[0].n_words, results[0].word_ranges) == (13, [[1, 11]])
    assert results[0].item_ids == ["10", "2"]
    assert (results[1].n_hit, results[1].longest_match) == (0, 9)
    assert (results[2].n_hit, results[2].clean_text) == (
        4,
        f"A {REMOVAL_MARKER}, and a {REMOVAL_MARKER}.",
    )
    assert [results[n].clean_text for n in (1, 3, 4)] == [texts[1], texts[3], None]


def test_flags_short_match_that_meets_item_coverage_threshold(spark):
    docs = make_documents(
        spark, ["x one two three four five six y", "x one two three four five y"]
    )
    results = collect_by_id(
        find_contamination(
            docs, make_benchmark(spark, (None, TWELVE_WORDS)), MatchThresholds(10, 0.5)
        )
    )
    assert [(results[n].n_hit, results[n].item_ids) for n in (0, 1)] == [
        (6, []),
        (0, []),
    ]


def test_removal_does_not_create_new_matches(spark):
    benchmark = make_benchmark(spark, (1, TWELVE_WORDS), (2, "short item"))
    docs = make_documents(spark, [TWELVE_WORDS.replace("six", "six short item")])
    cleaned = find_contamination(docs, benchmark).selectExpr(
        "doc_id", "clean_text AS text"
    )
    assert find_contamination(cleaned, benchmark).first().n_hit == 0


def test_block_size_does_not_affect_results_and_long_texts_are_fully_scanned(spark):
    passages = [generate_prose(n, 30) for n in range(5)]
    texts = [
        " ".join(passages),
        f"{generate_prose('long', 200_000)} {passages[3]}",
        None,
        generate_prose(9, 50),
    ]
    docs = make_documents(
        spark, [*enumerate(texts), (0, passages[1]), (None, passages[2])]
    )
    benchmark = make_benchmark(
        spark, *enumerate(passages), (5, f"{passages[0][-80:]} {passages[1]}")
    )
    baseline = find_contamination(docs, benchmark)
    assert_dataframes_equal(
        find_contamination(docs, benchmark, block_words=70), baseline
    )
    assert collect_by_id(baseline)[1].word_ranges == [[200_000, 200_030]]
