"""Exact BPE token counting that skips merging where possible.

Before the job starts, each vocabulary entry is encoded on its own to find those that produce a
single token. Being in the vocabulary isn't enough, as an entry may be unreachable by the merge
rules. Pre-tokens in this set count as 1 directly, and BPE merging runs only on the rest.
"""

import json
import re
from collections.abc import Callable
from functools import cached_property
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbclock.llm.batches import make_sliced_udf
from kerbclock.llm.columns import text_or_empty
from kerbclock.shipping import ship_library

# The characters with Unicode's White_Space property.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_KEY_LENGTH = 64


class _TokenCountCache(dict):
    """Cache of token counts for short strings, cleared when it is full."""

    def __init__(self, count_fn: Callable[[str], int]):
        self._count = count_fn

    def __missing__(self, key: str) -> int:
        count = self._count(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = count
        return count


def find_single_token_pretokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode to exactly one vocabulary token."""
    suffix = tokenizer.model.end_of_word_suffix or ""
    pieces = {
        entry.removesuffix(suffix)
        for entry in tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(
        piece for piece in pieces if len(tokenizer.model.tokenize(piece)) == 1
    )


class TokenCounter:
    """Counts tokens like ``Tokenizer.encode``, without added special tokens, truncation or padding.

    A special token that appears in the text counts as one token, matching the tokenizer's default.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        config = json.loads(self._tokenizer.to_str())
        added_tokens = config["added_tokens"]
        model = config["model"]
        if model["type"] != "BPE" or model["dropout"] or not config["pre_tokenizer"]:
            raise ValueError(
                "Expected a BPE tokenizer with a pre-tokenizer and without dropout"
            )
        unsupported_flags = ["single_word", "lstrip", "rstrip"]
        unsupported_flags += ["normalized"] if config["normalizer"] else []
        if any(token[flag] for token in added_tokens for flag in unsupported_flags):
            raise ValueError("Added tokens must match literally")
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self.whole_tokens = find_single_token_pretokens(self._tokenizer)
        self._words_stand_alone = self._splits_before_space()

    def _pre_tokens(self, text: str) -> list[str]:
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _splits_before_space(self) -> bool:
        """Check whether whitespace ends a pre-token regardless of the surrounding characters."""
        samples = ["a", "Σ", "7", ".", "'s", "\u0301"]
        separators = [" ", "  ", "\n", " \n", "\t", "\xa0"]
        return all(
            self._pre_tokens(left + separator + right)
            == self._pre_tokens(left) + self._pre_tokens(separator + right)
            for left, separator, right in product(samples, separators, samples)
        )

    @cached_property
    def _merged(self) -> _TokenCountCache:
        tokenize = self._tokenizer.model.tokenize
        return _TokenCountCache(lambda pre_token: len(tokenize(pre_token)))

    @cached_property
    def _words(self) -> _TokenCountCache:
        return _TokenCountCache(self._count_pre_tokens)

    def _count_pre_tokens(self, text: str) -> int:
        single_tokens = self.whole_tokens
        cache = self._merged
        return sum(
            [
                1 if piece in single_tokens else cache[piece]
                for piece in self._pre_tokens(text)
            ]
        )

    def _count_ordinary(self, text: str) -> int:
        if self._words_stand_alone:
            return sum(map(self._words.__getitem__, _SPACED_WORD.findall(text)))
        return self._count_pre_tokens(text)

    def count(self, text: str) -> int:
        segments = self._added.split(text)
        return len(segments) - 1 + sum(map(self._count_ordinary, segments))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, counted with a ``tokenizers`` BPE file, and the UTF-8 length ``n_bytes``.

    Texts are never truncated, and null text is treated as empty. Each row is counted independently,
    regardless of its id, with no shuffle. Only the driver reads the tokenizer file, and the
    broadcast size is bounded by the vocabulary size.
    """
    ship_library(docs.sparkSession)
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_file))

    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(map(counter.value.count, texts.to_pylist()), pa.int64())

    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": make_sliced_udf(token_count, "long")(
                F.make_valid_utf8(text_or_empty())
            ),
        }
    )
