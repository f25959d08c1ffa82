import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from kerbclock.llm.bloom_filter import BloomFilterConfig
from kerbclock.llm.language_model import (
    SmoothingConfig,
    score_documents,
    train_language_model,
)
from kerbclock.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)
from tests.support.comparison import assert_dataframes_equal

END_TOKEN = None


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def reference_score(text, train_texts, smoothing, bloom_config):
    """Score a text with the model's smoothing and quantisation, using dictionary-backed counts."""
    counts = Counter()
    for tokens in ([END_TOKEN, *tokenize(train_text)] for train_text in train_texts):
        for end in range(2, len(tokens) + 1):
            widths = range(1, min(smoothing.order, end) + 1)
            counts.update(tuple(tokens[end - width : end]) for width in widths)
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1

    def quantised_count(ngram):
        return float(
            bloom_config.count_at(bloom_config.level_of(np.array(counts[tuple(ngram)])))
        )

    tokens, score = [END_TOKEN, *tokenize(text)], 0.0
    for end in range(2, len(tokens) + 1):
        probability = (quantised_count(tokens[end - 1 : end]) + 1) / total
        for width in range(2, min(smoothing.order, end) + 1):
            context_count = quantised_count(tokens[end - width : end - 1])
            backoff_weight = (
                smoothing.novelty * max(context_count, 1) ** smoothing.novelty_growth
            )
            count = quantised_count(tokens[end - width : end])
            probability = (count + backoff_weight * probability) / (
                context_count + backoff_weight
            )
        score += math.log10(probability)
    return score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    bloom_config = BloomFilterConfig()
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = np.concatenate([rng.zipf(1.7, 20_000), np.zeros(20_000, int)])
    bits = np.frombuffer(
        bloom_config.build(keys[counts > 0], counts[counts > 0]), np.uint8
    )
    levels = bloom_config.probe(
        bits, np.zeros(len(keys), int), np.full(len(keys), len(bits)), keys
    )
    errors = levels - bloom_config.level_of(counts)
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.015
        and (errors > 1).mean() < 0.0005
    )


def test_count_quantisation_error_is_bounded():
    bloom_config = BloomFilterConfig()
    counts = np.array([1, 2, 3, 4, 17, 1000, 10**6, 10**15])
    quantised = bloom_config.count_at(bloom_config.level_of(counts))
    assert quantised[:3].tolist() == [1, 2, 3]
    assert np.all(abs(quantised / counts - 1) <= 0.25)


def test_scores_match_reference_without_false_positives(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b d A B",
        "a b c",
        "a b c",
        generate_prose(1, 300),
    ]
    texts = [*train_texts, "c b a", "a b never seen", generate_prose(2, 50)]
    smoothing = SmoothingConfig(order=3)
    bloom_config = BloomFilterConfig(bits_per_member=64, hashes=16)
    model = train_language_model(
        make_documents(spark, train_texts), smoothing, bloom_config, 500
    )
    scored = collect_by_id(score_documents(make_documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        assert scored[doc_id].score == pytest.approx(
            reference_score(text, train_texts, smoothing, bloom_config)
        )


def test_shuffle_scoring_matches_broadcast_including_very_long_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 400_000),
        *(generate_prose(n, 80) for n in range(1, 30)),
    ]
    docs = make_documents(spark, texts)
    model = train_language_model(docs.filter("doc_id != 6"), text_bytes_per_shard=20)
    assert model.store.shards.count() < model.store.n_shards
    broadcast_scores = score_documents(docs, model)
    assert_dataframes_equal(
        score_documents(docs, model, max_broadcast_bytes=0), broadcast_scores
    )
    assert collect_by_id(broadcast_scores)[6].n_tokens == 400_001


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    def generate_markov_words(seed):
        rng, state = random.Random(seed), 0
        return [
            f"w{(state := (3 * state + rng.choice([1, 2, 5])) % 101)}"
            for _ in range(200)
        ]

    model = train_language_model(
        make_documents(spark, [" ".join(generate_markov_words(n)) for n in range(100)])
    )
    words = generate_markov_words("held out")
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    original, shuffled = map(
        collect_by_id(score_documents(make_documents(spark, texts), model)).get, (0, 1)
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.score > original.base_score > shuffled.score


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    model = train_language_model(make_documents(spark, []))
    (row,) = score_documents(make_documents(spark, ["two words"]), model).collect()
    assert tuple(row) == (0, 3, 0, 0, 0.0, 0.0, 1.0)


def test_query_holds_out_one_seventh_and_uses_exact_unigram_counts(
    spark, corpus_dir, corpus_texts
):
    held_out_ids = {
        doc_id for doc_id in corpus_texts if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    train_ids = corpus_texts.keys() - held_out_ids
    counts = Counter(
        token for doc_id in train_ids for token in tokenize(corpus_texts[doc_id])
    )
    total = counts.total() + len(counts) + 1
    scored = collect_by_id(language_model_scores(spark, corpus_dir))
    assert scored.keys() == corpus_texts.keys()
    assert {row.train_tokens for row in scored.values()} == {counts.total()}
    for doc_id, row in scored.items():
        token_counts = [counts[token] for token in tokenize(corpus_texts[doc_id])]
        assert row.held_out == (doc_id in held_out_ids)
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / total) for c in token_counts)
        )
    assert (
        sum(scored[doc_id].score - scored[doc_id].base_score for doc_id in held_out_ids)
        > 0
    )
