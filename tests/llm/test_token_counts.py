import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from kerbclock.llm.queries import WORD_TOKENIZER, document_token_counts, tokenizer_file
from kerbclock.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)

FRAGMENTS = [
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|"),
    *("'s", "'LL", "the", "Σ", "İ", "12"),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "\u200b",
        "\u0301",
        "\u0338",
        ".",
    ),
]


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def counter_and_library(request):
    path = tokenizer_file(request.param)
    return TokenCounter(path), Tokenizer.from_file(path)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map("".join)
)
def test_count_matches_reference_tokenizer(counter_and_library, text):
    counter, tokenizer = counter_and_library
    assert counter.count(text) == reference_token_count(tokenizer, text)


def save_tokenizer(tmp_path, model, pre_tokenizer):
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizer
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    return tmp_path / "tokenizer.json"


def test_whole_tokens_exclude_vocab_entries_unreachable_by_merges(tmp_path):
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    model = models.BPE(vocab, [("a", "b"), ("b", "c"), ("a", "bc")])
    counter = TokenCounter(
        save_tokenizer(tmp_path, model, pre_tokenizers.WhitespaceSplit())
    )
    assert counter.whole_tokens == {"a", "b", "c", "ab", "bc"}
    assert counter.count("abc bc") == 3


def test_does_not_split_tokens_with_trailing_whitespace(tmp_path):
    model = models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    pre_tokenizer = pre_tokenizers.Split(Regex(r"\S+\s*"), "isolated")
    assert (
        TokenCounter(save_tokenizer(tmp_path, model, pre_tokenizer)).count("a a a") == 3
    )


def test_rejects_non_bpe_models(tmp_path):
    path = save_tokenizer(
        tmp_path, models.WordLevel({"a": 0}, "a"), pre_tokenizers.WhitespaceSplit()
    )
    with pytest.raises(ValueError, match="BPE"):
        TokenCounter(path)


def test_counts_edge_case_and_very_long_texts_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100_000), "xy" * 100_000]
    path = tokenizer_file(WORD_TOKENIZER)
    counts = collect_by_id(count_tokens(make_documents(spark, texts), path))
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        assert counts[doc_id].n_tokens == reference_token_count(tokenizer, text)
        assert counts[doc_id].n_bytes == len((text or "").encode())


def test_query_matches_reference_tokenizer(spark, corpus_dir, corpus_texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    counts = collect_by_id(document_token_counts(spark, corpus_dir))
    for doc_id, text in corpus_texts.items():
        n_tokens = reference_token_count(tokenizer, text)
        assert counts[doc_id][1:] == (len(text.encode()), n_tokens, n_tokens > 2048)
