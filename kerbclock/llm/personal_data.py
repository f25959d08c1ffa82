"""Detect personal data (PII) with regexes and a skip-chain conditional random field (CRF).

Regexes match well-formed email addresses, IP addresses, card numbers and phone numbers. The CRF
uses these matches as features and adds context-dependent entities: secrets, names and repeated
mentions of any entity. Skip edges link each candidate entity token to its next mention, so a name
introduced by a cue is also detected where it appears without one.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.llm import batches
from kerbclock.llm.columns import text_or_empty, with_struct_fields
from kerbclock.llm.personal_patterns import (
    CUES,
    KINDS,
    Span,
    find_cue_spans,
    sort_spans,
    find_pattern_spans,
)
from kerbclock.llm.skip_chain import FEATURE_SLOTS, Graph, SkipChainCrf, path_neighbours
from kerbclock.shipping import ship_library

SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_KIND_TO_LABEL = {kind: label for label, kind in enumerate(KINDS, 1)}

_TOKEN_TRANSLATION_TABLE = batches.make_translation_table(
    batches.WHITE_SPACE + b"\"',:;<=>[]{}()", fold_case=False
)
_TRAILING_PUNCTUATION = b".!?"
# Word shape encoding: "a" for lowercase or non-ASCII letters, "A" for uppercase and "9" for digits.
_SHAPE_TRANSLATION_TABLE = bytes(
    ord(
        "a"
        if c.islower() or c > "\x7f"
        else "A" if c.isupper() else "9" if c.isdigit() else c
    )
    for c in map(chr, range(256))
)
# Tokens eligible for skip edges: capitalised words, and longer tokens containing a digit or "@".
_NOTABLE_SHAPE = re.compile(rb"A.{2}|(?=.{6}).*[9@]")
_BIAS_SLOT = 0
_PRIOR_LOG_ODDS = -4.0


class _Tokens(NamedTuple):
    graph: Graph
    edges: (
        np.ndarray
    )  # token start and end offsets, in code points of the concatenated texts
    text_starts: np.ndarray


def _short_word_shape(shape: bytes) -> bytes:
    """Return a shape's first character or, if it has a digit, its character set and length bucket."""
    if b"9" not in shape:
        return shape[:1]
    return bytes([*sorted(set(shape)), (len(shape) // 4).bit_length()])


def _extract_token_features(tokens: list[bytes]) -> tuple[np.ndarray, ...]:
    """Return each distinct token's word hash, shape hash, skip key and trailing punctuation count.

    Tokens share a skip key if they differ only in case, dots, underscores, hyphens or an email
    domain. The key is 0 for tokens that are not eligible for skip edges.
    """
    stripped = [token.rstrip(_TRAILING_PUNCTUATION) or token for token in tokens]
    punct_counts = np.fromiter(map(len, tokens), int) - np.fromiter(
        map(len, stripped), int
    )
    joined_shapes = pa.scalar(b" ".join(stripped).translate(_SHAPE_TRANSLATION_TABLE))
    encoded = (
        pc.split_pattern(joined_shapes, " ").values[: len(stripped)].dictionary_encode()
    )
    shapes = encoded.dictionary.to_pylist()
    codes = encoded.indices.to_numpy()
    candidates = np.flatnonzero(
        np.array([bool(_NOTABLE_SHAPE.match(s)) for s in shapes], bool)[codes]
    )
    skip_keys = np.zeros(len(stripped), np.uint64)
    skip_keys[candidates] = batches.hash_words(
        stripped[i].partition(b"@")[0].translate(None, b"._-").lower()
        for i in candidates.tolist()
    )
    words = batches.hash_words(map(bytes.lower, stripped))
    return (
        words,
        batches.hash_words(map(_short_word_shape, shapes))[codes],
        skip_keys,
        punct_counts,
    )


def _spans_to_token_labels(
    token_offsets: np.ndarray, text_starts: np.ndarray, spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return the label of the span overlapping each token, or 0 if there is none."""
    labels = np.zeros(len(token_offsets), np.int64)
    starts, ends = np.ascontiguousarray(token_offsets.T)
    for offset, text_spans in zip(text_starts.tolist(), spans):
        for kind, start, end in text_spans:
            first_token = ends.searchsorted(offset + start, side="right")
            labels[first_token : starts.searchsorted(offset + end)] = _KIND_TO_LABEL[
                kind
            ]
    return labels


def _tokenise(texts: Sequence[str], matches: Sequence[Sequence[Span]]) -> _Tokens:
    encoded = [text.encode() for text in texts]
    tokens = batches.split_words(encoded, _TOKEN_TRANSLATION_TABLE)
    words, shapes, skip_keys, punct_counts = (
        feature[tokens.codes] for feature in _extract_token_features(tokens.distinct)
    )
    continuation_bytes = np.flatnonzero(
        np.frombuffer(b" ".join(encoded), np.uint8) & 0xC0 == 0x80
    )
    token_offsets = tokens.edges - np.searchsorted(continuation_bytes, tokens.edges)
    token_offsets[:, 1] -= punct_counts
    text_starts = batches.lengths_to_offsets([len(text) + 1 for text in texts])

    # Mask the word and shape of validated matches so the CRF doesn't learn to tag invalid lookalikes.
    match_labels = _spans_to_token_labels(token_offsets, text_starts, matches).view(
        np.uint64
    )
    words, shapes = (
        np.where(match_labels > 0, match_labels, values) for values in (words, shapes)
    )

    text_ids = np.repeat(np.arange(len(texts)), tokens.per_text)
    chain_src = np.flatnonzero(text_ids[:-1] == text_ids[1:])
    chain = path_neighbours(len(text_ids), chain_src, chain_src + 1)
    candidates = np.flatnonzero(skip_keys)
    candidates = candidates[np.argsort(skip_keys[candidates], kind="stable")]
    src, dst = candidates[:-1], candidates[1:]
    is_repeat = (skip_keys[src] == skip_keys[dst]) & (text_ids[src] == text_ids[dst])
    skips = path_neighbours(len(text_ids), src[is_repeat], dst[is_repeat])

    def gather(values: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        return np.append(values, np.uint64(0))[neighbours]

    next_pos, prev_pos = chain
    shapes_with_punct = shapes + (punct_counts > 0)
    contexts = [
        words,
        shapes,
        gather(words, prev_pos),
        gather(words, next_pos),
        gather(shapes_with_punct, prev_pos),
    ]
    # Cross every context feature with the token's own shape.
    slots = [
        batches.extend(shapes + n, context) % FEATURE_SLOTS
        for n, context in enumerate(contexts)
    ]
    features = np.stack(
        [np.full(len(text_ids), _BIAS_SLOT), *(row.view(np.int64) for row in slots)]
    )
    return _Tokens(
        Graph(features, np.concatenate([chain, skips])), token_offsets, text_starts
    )


def tag_texts(
    texts: Sequence[str], matches: Sequence[Sequence[Span]], crf: SkipChainCrf
) -> list[list[Span]]:
    """Return each text's pattern matches plus the spans the CRF predicts for its other tokens."""
    graph, token_offsets, text_starts = _tokenise(texts, matches)
    labels = crf.marginals(graph).argmax(axis=1)
    labels[_spans_to_token_labels(token_offsets, text_starts, matches) > 0] = 0
    predictions: list[list[Span]] = [[] for _ in texts]
    for i in np.flatnonzero(labels):
        text_id = text_starts.searchsorted(token_offsets[i, 0], side="right") - 1
        start, end = (token_offsets[i] - text_starts[text_id]).tolist()
        kind = KINDS[labels[i] - 1]
        spans = predictions[text_id]
        if (
            spans
            and spans[-1].kind == kind
            and texts[text_id][spans[-1].end : start] == " "
        ):
            start = spans.pop().start
        spans.append(Span(kind, start, end))
    return [
        sort_spans([*matched, *predicted])
        for matched, predicted in zip(matches, predictions)
    ]


def generate_weak_labels(docs: DataFrame) -> DataFrame:
    """Return texts containing a digit, "@" or a cue, labelled with pattern and cue ``spans``.

    These weak labels replace manual annotation. The CRF generalises to contexts without a cue.
    """
    ship_library(docs.sparkSession)

    def label_batch(texts: pa.Array) -> pa.Array:
        spans = (
            [*find_cue_spans(text), *find_pattern_spans(text)]
            for text in texts.to_pylist()
        )
        return pa.array(spans, _ARROW_SPANS_TYPE)

    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    candidates = texts.filter(F.col("text").rlike("|".join(["[0-9@]", *CUES.values()])))
    return candidates.withColumn(
        "spans", batches.make_sliced_udf(label_batch, SPANS_SCHEMA)("text")
    )


def train_tagger(
    labelled: DataFrame,
    max_documents: int = 600,
    max_chars: int = 4000,
    epochs: int = 6,
) -> SkipChainCrf:
    """Train the CRF on rows of ``text`` and ``spans``. Span kinds must be in ``KINDS``.

    Training uses a hash-based sample of up to ``max_documents`` texts, each with at most
    ``max_chars`` characters. Rows with a null text or null spans are skipped. With no training
    examples, the CRF adds nothing to the pattern matches.
    """
    eligible = labelled.filter((F.length("text") <= max_chars) & F.isnotnull("spans"))
    # Keep one text in each of a fixed number of buckets, so more partitions don't transfer more rows.
    buckets = eligible.groupBy(
        F.pmod(F.xxhash64("text"), F.lit(2 * max_documents)).alias("lot")
    )
    bucket_samples = buckets.agg(
        F.min(F.struct(F.xxhash64("text"), "text", "spans")).alias("winner")
    )
    sample = bucket_samples.orderBy("lot").limit(max_documents)
    examples = sample.select("winner.text", "winner.spans").collect()
    minibatches = []
    for start in range(0, len(examples), 8):
        texts, spans = zip(*examples[start : start + 8])
        graph, token_offsets, text_starts = _tokenise(
            texts, [find_pattern_spans(text) for text in texts]
        )
        minibatches.append(
            (graph, _spans_to_token_labels(token_offsets, text_starts, spans))
        )
    crf = SkipChainCrf.untrained(1 + len(KINDS))
    crf.emission[_BIAS_SLOT, 1:] = _PRIOR_LOG_ODDS
    crf.fit(minibatches, epochs)
    return crf


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with ``[kind]``. Overlapping spans are merged under the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_personal_data(docs: DataFrame, crf: SkipChainCrf) -> DataFrame:
    """Add ``pattern_spans``, ``spans`` (pattern and CRF spans) and ``redacted_text`` columns.

    Spans use end-exclusive code point offsets and are sorted by start, then kind. Pattern matches
    of different kinds may overlap; CRF spans never overlap any other span. Null or empty texts have
    no spans and are left unchanged. Each row is tagged independently and in full, regardless of
    its id. The CRF has a fixed size and is broadcast.
    """
    ship_library(docs.sparkSession)
    broadcast_crf = docs.sparkSession.sparkContext.broadcast(crf)

    def tag_and_redact(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        matches = [find_pattern_spans(text) for text in texts]
        spans = tag_texts(texts, matches, broadcast_crf.value)
        redacted = [
            redact(text, text_spans) if text_spans else None
            for text, text_spans in zip(texts, spans)
        ]
        fields = {
            "pattern_spans": pa.array(matches, _ARROW_SPANS_TYPE),
            "spans": pa.array(spans, _ARROW_SPANS_TYPE),
            "redacted_text": pa.array(redacted, pa.string()),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    result_type = f"struct<pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, redacted_text string>"
    result = batches.make_sliced_udf(tag_and_redact, result_type)(
        F.make_valid_utf8(text_or_empty())
    )
    tagged = with_struct_fields(docs, result)
    return tagged.withColumn("redacted_text", F.coalesce("redacted_text", "text"))
