import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbclock.llm.personal_data import (
    SPANS_SCHEMA,
    find_personal_data,
    train_tagger,
    generate_weak_labels,
)
from kerbclock.llm.personal_patterns import find_pattern_spans
from kerbclock.llm.queries import personal_data_spans
from kerbclock.llm.skip_chain import Graph, SkipChainCrf, path_neighbours
from tests.llm.corpus import collect_by_id, make_documents, generate_prose

# All names, addresses, numbers and passwords in this file are synthetic.
FRAGMENTS = [
    *(
        "a",
        "é",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "x.org",
        "1.2.3.",
    ),
    *("4111 1111 1111 1111", "4111111111111112", "+1 (202) 555-0100", "٣"),
]


def passes_luhn(digits):
    doubled = (
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(doubled))) % 10 == 0


def reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def story(seed):
    """Return a text that mentions a person and a place three times each, plus the person spans.

    Only one mention of each name has context that identifies its entity type.
    """
    rng = random.Random(seed)
    person, place = (
        "".join(rng.choices("aeiklmnorst", k=7)).capitalize() for _ in range(2)
    )
    sentences = [f"We met Dr. {person} today.", f"We drove to {place} today."]
    sentences += [f"They like {name} a lot." for name in (person, place) * 2]
    rng.shuffle(sentences)
    text = " ".join(
        f"{sentence} {generate_prose((seed, i), 12)}"
        for i, sentence in enumerate(sentences)
    )
    return text, [("person", *match.span()) for match in re.finditer(person, text)]


@pytest.fixture(scope="module")
def field(spark):
    train_df = spark.createDataFrame(
        map(story, range(300)), f"text string, spans {SPANS_SCHEMA}"
    )
    return train_tagger(train_df)


def detect_spans(spark, texts, crf):
    tagged = collect_by_id(find_personal_data(make_documents(spark, texts), crf))
    return {(doc_id, *span) for doc_id, row in tagged.items() for span in row.spans}


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_pattern_spans(text) == reference_spans(text)


@pytest.mark.parametrize("skips, tolerance", [([], 0.02), ([(0, 3), (1, 4)], 0.06)])
def test_marginals_approximate_exact_enumeration(skips, tolerance):
    rng = np.random.default_rng(3)
    crf = SkipChainCrf.untrained(3)
    crf.emission[:5] = rng.normal(size=(5, 3))
    crf.edges[:] = rng.normal(scale=0.7, size=(2, 3, 3))
    edges = [[(i, i + 1) for i in range(4)], skips]
    neighbours = [
        path_neighbours(5, *np.array(edge_list, int).reshape(-1, 2).T)
        for edge_list in edges
    ]
    exact = np.zeros((5, 3))
    for labels in product(range(3), repeat=5):
        score = crf.emission[range(5), labels].sum()
        score += sum(
            crf.edges[k, labels[a], labels[b]] for k in (0, 1) for a, b in edges[k]
        )
        exact[range(5), labels] += np.exp(score)
    marginals = crf.marginals(Graph(np.arange(5)[None], np.concatenate(neighbours)))
    assert marginals == pytest.approx(
        exact / exact.sum(axis=1, keepdims=True), abs=tolerance
    )


def test_skip_edges_propagate_labels_to_ambiguous_mentions_of_unseen_names(
    spark, field
):
    texts, spans = zip(*map(story, range(1000, 1050)))
    expected = {
        (doc_id, *span) for doc_id, doc_spans in enumerate(spans) for span in doc_spans
    }
    predicted = detect_spans(spark, texts, field)
    assert len(predicted & expected) >= 0.95 * max(len(expected), len(predicted))

    linear_chain_crf = replace(
        field, edges=field.edges * np.float32([1, 0])[:, None, None]
    )
    linear_chain_spans = detect_spans(spark, texts, linear_chain_crf)
    assert len(linear_chain_spans & expected) <= 0.7 * max(
        len(expected), len(linear_chain_spans)
    )


def test_weak_labels_cover_all_mentions_of_cued_entities(spark):
    text = "Dear Ms. Vonka, password=hunter2abc is set. Vonka, keep hunter2abc safe."
    (row,) = generate_weak_labels(
        make_documents(spark, [text, "No cue here.", None])
    ).collect()
    labelled = sorted((kind, text[start:end]) for kind, start, end in row.spans)
    assert labelled == [("person", "Vonka")] * 2 + [("secret", "hunter2abc")] * 2


def test_spans_use_code_point_offsets_and_cover_very_long_texts(spark, field):
    filler = generate_prose("filler", 150_000).lower()
    texts = [
        "😀 é jo@mail.example.org, 192.0.2.7 and 999.0.2.7; 4111111111111112 fails.",
        f"We met Dr. Olmarin today. {filler} They like OLMARIN a lot.",
        "a" * 300_000 + "@" + "1" * 300_000,
        None,
    ]
    tagged = collect_by_id(find_personal_data(make_documents(spark, texts), field))
    assert list(map(tuple, tagged[0].spans)) == [("email", 4, 23), ("ip", 25, 34)]
    assert [tagged[doc_id].redacted_text for doc_id in range(4)] == [
        "😀 é [email], [ip] and 999.0.2.7; 4111111111111112 fails.",
        f"We met Dr. [person] today. {filler} They like [person] a lot.",
        *texts[2:],
    ]


def test_query_preserves_pattern_spans_and_adds_only_secrets(
    spark, corpus_dir, corpus_texts
):
    tagged = collect_by_id(personal_data_spans(spark, corpus_dir))
    added_spans = set()
    secret_spans = set()
    for doc_id, text in corpus_texts.items():
        row, spans = tagged[doc_id], reference_spans(text)
        span_strings = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, *_ in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
        added_spans |= {
            (doc_id, span)
            for span in row.spans.split(",")
            if span and span not in span_strings
        }
        secret_matches = re.finditer(
            r'(?<=password=)\w+|(?<=token = ")\w+|AKIA\w+', text
        )
        secret_spans |= {
            (doc_id, "secret:%d:%d" % match.span()) for match in secret_matches
        }
    assert secret_spans and len(added_spans & secret_spans) >= 0.9 * max(
        len(added_spans), len(secret_spans)
    )
