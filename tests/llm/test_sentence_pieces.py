import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kerbclock.llm import merge_dropout
from kerbclock.llm.queries import PIECE_MODEL, sampled_segmentations, tokenizer_file
from kerbclock.llm.sentence_pieces import (
    PieceCodec,
    SentencePieceTokenizer,
    encode_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)

FRAGMENTS = [
    " ",
    "   ",
    " " * 17,
    "\n",
    "the",
    "ing",
    "aaaaa",
    "====",
    "<s>",
    "<0x41>",
    "𓀀",
    "é",
]
texts_strategy = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=15).map(
        "".join
    ),
    min_size=1,
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def pieces(spark):
    return SentencePieceTokenizer(spark, tokenizer_file(PIECE_MODEL))


def encode(codec, texts, dropout):
    return codec.encode(
        pa.array(texts, pa.string()), np.full(len(texts), 7, np.uint64), dropout
    )


@settings(deadline=None)
@given(texts_strategy)
def test_ids_match_sentencepiece_without_dropout(codec, library, texts):
    texts = [text.replace("▁", "") for text in texts]
    assert encode(codec, texts, 0.0).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(texts_strategy, st.sampled_from([0.1, 0.5, 1.0]))
def test_sampled_segmentations_decode_to_original_text(codec, library, texts, dropout):
    texts = [*texts, "▁a ▁ b"]
    encoded = encode(codec, texts, dropout)
    assert codec.decode(encoded).to_pylist() == texts
    assert [library.decode(ids) for ids in encoded.to_pylist() if ids] == list(
        filter(None, texts)
    )


def test_token_count_with_dropout_matches_sentencepiece_sampling(codec, library):
    text = generate_prose(1, 20_000)
    for dropout in (0.1, 0.5):
        sampled = library.encode(text, enable_sampling=True, alpha=dropout)
        assert len(encode(codec, [text], dropout)[0]) == pytest.approx(
            len(sampled), rel=0.015
        )
    assert len(encode(codec, [text], 1.0)[0]) == len(text) + 1


def test_matrix_and_heap_merge_implementations_agree(codec, monkeypatch):
    texts = [generate_prose(2, 500), "a" * 100 + " " * 20 + "=" * 90]
    matrix_ids = encode(codec, texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_WIDTHS", (1,))
    assert encode(codec, texts, 0.3) == matrix_ids


def test_ids_depend_on_seed_and_document_but_not_on_partitioning(spark, pieces):
    docs = make_documents(spark, [generate_prose(3, 200)] * 4)

    def collect_token_ids(df, seed):
        encoded = collect_by_id(encode_documents(df, pieces, seed=seed))
        return [tuple(encoded[doc_id].token_ids) for doc_id in range(4)]

    baseline_ids = collect_token_ids(docs.coalesce(1), seed=1)
    assert collect_token_ids(docs.repartition(3), seed=1) == baseline_ids
    assert len({*baseline_ids, *collect_token_ids(docs, seed=2)}) == 8


def test_edge_case_and_very_long_texts_round_trip(spark, pieces):
    texts = [*EDGE_CASE_TEXTS, generate_prose(4, 100_000), "ab" * 30_000]
    encoded = encode_documents(make_documents(spark, texts), pieces)
    decoded = collect_by_id(
        encoded.withColumn("decoded", pieces.decode(F.col("token_ids")))
    )
    assert [decoded[doc_id].decoded for doc_id in range(len(texts))] == texts
    assert [(decoded[n].token_ids, decoded[n].n_tokens) for n in (0, 1)] == [
        (None, 0),
        ([], 0),
    ]


def test_decode_handles_control_tokens_invalid_bytes_and_invalid_ids(codec, library):
    hello_ids = library.encode("hello")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    encoded = pa.array(
        [[1, *hello_ids, 2], [invalid_byte_id], [99_999], [-1], [None]],
        pa.list_(pa.int32()),
    )
    assert codec.decode(encoded).to_pylist() == ["hello", "\ufffd", None, None, None]


def test_query_returns_ids_decodable_by_sentencepiece(
    spark, library, corpus_dir, corpus_texts
):
    encoded = collect_by_id(sampled_segmentations(spark, corpus_dir))
    assert {
        row.doc_id: library.decode(row.token_ids) for row in encoded.values()
    } == corpus_texts
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) for row in encoded.values()
    )
