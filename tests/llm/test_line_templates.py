import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from kerbclock.llm.line_templates import TemplateRules, drop_recurring_lines
from kerbclock.llm.queries import deduplicated_lines
from tests.llm.corpus import collect_by_id, make_documents, generate_prose


def reference_dropped_lines(texts, rules=TemplateRules()):
    """Return the line numbers to drop per document, applying the rules to token strings in Python."""
    line_tokens = {}
    for doc_id, text in texts.items():
        for line_number, line in enumerate(text.split("\n")):
            raw_tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
            masked = [
                "<*>" if re.search("[0-9@]|://", token) else token
                for token in raw_tokens
            ]
            if raw_tokens:
                has_word = any(map(str.isalpha, "".join(masked)))
                line_tokens[doc_id, line_number] = masked if has_word else raw_tokens

    def leaf_key(tokens):
        return len(tokens), *tokens[: rules.leading_tokens]

    counts = Counter(
        (leaf_key(tokens), *t)
        for tokens in line_tokens.values()
        for t in enumerate(tokens)
    )
    lines_by_template = defaultdict(list)
    for line_id, tokens in line_tokens.items():
        fixed = [
            t
            for t in enumerate(tokens)
            if counts[leaf_key(tokens), *t] >= rules.min_documents
        ]
        is_similar = len(fixed) / len(tokens) >= rules.min_similarity
        if is_similar:
            ranked = enumerate(
                sorted((counts[leaf_key(tokens), *t] for t in fixed), reverse=True), 1
            )
            support = next(
                count
                for rank, count in ranked
                if rank / len(tokens) >= rules.min_similarity
            )
            fixed = [
                t
                for t in fixed
                if counts[leaf_key(tokens), *t] > rules.max_field_share * support
            ]
        lines_by_template[
            leaf_key(tokens), *(fixed if is_similar else enumerate(tokens))
        ].append(line_id)
    doc_frequency = {}
    for line_ids in lines_by_template.values():
        doc_ids = {doc_id for doc_id, _ in line_ids}
        doc_frequency |= {
            line_id: len(doc_ids) for line_id in line_ids if line_id[0] != min(doc_ids)
        }
    dropped = defaultdict(list)
    for (doc_id, is_duplicate), run in groupby(
        line_tokens, lambda line_id: (line_id[0], line_id in doc_frequency)
    ):
        line_ids = list(run)
        is_passage = (
            sum(len(line_tokens[line_id]) for line_id in line_ids)
            >= rules.min_passage_words
        )
        for line_id in line_ids:
            if is_duplicate and (
                is_passage or doc_frequency[line_id] >= rules.min_documents
            ):
                dropped[doc_id].append(line_id[1])
    return dropped


def clean_texts(spark, texts, **options):
    result = collect_by_id(
        drop_recurring_lines(make_documents(spark, texts), **options)
    )
    return [result[doc_id].clean_text for doc_id in range(len(texts))]


def test_lines_differing_in_masked_values_or_variable_fields_share_a_template(spark):
    bodies = [generate_prose(n, 30) for n in range(3)]
    texts = [
        f"Page {n} of  17\n{bodies[n]}\n\nThis entry was written by {name} for the blog"
        for n, name in enumerate(["Ada", "Bo", "Cy"])
    ]
    assert clean_texts(spark, texts) == [texts[0], f"{bodies[1]}\n", f"{bodies[2]}\n"]
    assert clean_texts(spark, texts, keep_first=False) == [
        f"{text}\n" for text in bodies
    ]


def make_bylines(count):
    """Generate bylines from a single template with synthetic names and topics."""
    rng = random.Random(0)
    fields = [
        ["".join(rng.choices("bdkmoua", k=8)) for _ in range(n)] for n in (200, 200, 50)
    ]
    template = "This entry was posted by {} {} under {} on the blog"
    return [template.format(*map(rng.choice, fields)) for _ in range(count)]


@pytest.mark.parametrize("count", [10, 1_000, 10_000])
def test_word_fields_remain_variable_when_values_repeat(spark, count):
    texts = make_bylines(count)
    assert clean_texts(spark, texts) == [texts[0], *[""] * (count - 1)]


def test_detects_rare_template_sharing_a_leaf_with_common_template(spark):
    common = make_bylines(2_000)
    rare = [
        f"This entry was taken down because {name} asked us to do so" for name in "ABC"
    ]
    assert [text for text in clean_texts(spark, common + rare) if text] == [
        common[0],
        rare[0],
    ]


def test_keeps_superficially_similar_lines(spark):
    texts = [
        "In two documents\nIt was a dark and stormy night\n1 2\nthrice\nthrice\nthrice",
        "In two documents\nIt was a fine day for walking\n3 4\nAda wrote this line for the blog",
        "It was a mistake to leave early\n5 6\nBo wrote this line for the blog",
        "Cy wrote this line for the blog",
    ]
    assert clean_texts(spark, texts) == texts


def test_removes_long_duplicate_passage_regardless_of_document_length(spark):
    passage = generate_prose("passage", 20_000)
    filler = "\n".join(generate_prose(n, 8) for n in range(5_000))
    texts = [passage, f"{filler}\n{passage}", f"{passage}\r\n{passage}", None, ""]
    assert clean_texts(spark, texts) == [passage, filler, "", None, ""]


def test_deduplicates_line_over_fifty_words_across_two_documents(spark):
    long_line = generate_prose("long", 51)
    short_line = generate_prose("shorter", 50)
    bodies = [f"{generate_prose(n, 30)}\n{short_line}" for n in range(2)]
    texts = [f"{long_line}\n{text}" for text in bodies]
    assert clean_texts(spark, texts) == [texts[0], bodies[1]]
    assert clean_texts(spark, texts, keep_first=False) == bodies


def test_deduplicates_passage_of_short_lines_across_two_documents(spark):
    passage = "{}\n{}\n\n{}".format(
        *(generate_prose(f"part {n}", 17) for n in range(3))
    )
    texts = [f"Thank you\n{generate_prose(n, 30)}\n{passage}" for n in range(2)]
    assert clean_texts(spark, texts) == [
        texts[0],
        f"Thank you\n{generate_prose(1, 30)}\n",
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        *[(1, "just mine")] * 3,
        (None, "shared\na"),
        (8, "shared\nb"),
        (9, "shared\nc"),
    ]
    result = (
        drop_recurring_lines(make_documents(spark, rows))
        .select("doc_id", "clean_text")
        .collect()
    )
    expected = [*[(1, "just mine")] * 3, (None, "a"), (8, "shared\nb"), (9, "c")]
    assert Counter(map(tuple, result)) == Counter(expected)


def test_query_matches_reference_implementation(spark, corpus_dir, corpus_texts):
    expected = reference_dropped_lines(corpus_texts)
    result = collect_by_id(deduplicated_lines(spark, corpus_dir))
    assert expected
    for doc_id, text in corpus_texts.items():
        lines = text.split("\n")
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if line_number not in expected[doc_id]
        ]
        expected_row = (
            len(lines),
            len(expected[doc_id]),
            sorted(expected[doc_id]),
            "\n".join(retained_lines),
        )
        assert result[doc_id][1:] == expected_row
