"""Detect and remove benchmark contamination using a generalised suffix automaton.

Documents and benchmark items are normalised identically: A-Z is lowercased and words are split on
non-alphanumeric ASCII characters. The automaton is broadcast, so documents are scanned without a
shuffle. A benchmark too large for one automaton is processed in blocks, with one corpus scan each,
and only the match results are joined back to the documents.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import repartition_for_skew_join
from kerbclock.llm.batches import iter_slices, to_utf8_bytes, make_translation_table
from kerbclock.llm.columns import document_key, unique_column_name, with_struct_fields
from kerbclock.llm.suffix_automaton import Item, SuffixAutomaton, merge_ranges
from kerbclock.shipping import ship_library
from kerbclock.sources.scratch import materialize

# The marker counts as a word, so the words around a removed span can't form a new match.
REMOVAL_MARKER = "[…]"

_NORMALISATION_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
_WORD = re.compile(rb"[^ ]+")
_MATCH_FIELDS = (
    "longest_match long, word_ranges array<array<long>>, item_ids array<string>"
)
_RESULT_SCHEMA = f"struct<n_words long, n_hit long, {_MATCH_FIELDS}, clean_text string>"
_ARROW_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "word_ranges": pa.list_(pa.list_(pa.int64())),
        "item_ids": pa.list_(pa.string()),
        "clean_text": pa.string(),
    }
)


@dataclass(frozen=True)
class MatchThresholds:
    """A match qualifies once it spans ``length`` words or a ``coverage`` fraction of its item."""

    length: int = 10
    coverage: float = 1.0

    def window(self, n_item_words: int) -> int:
        return max(1, min(self.length, math.ceil(self.coverage * n_item_words)))


def _iter_benchmark_blocks(
    benchmark: DataFrame, thresholds: MatchThresholds, block_words: int
) -> Iterator[list[Item]]:
    """Yield at least one block of items, each with at most ``block_words`` words or one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    block, n_words = [], 0
    for item_id, text in items.dropna(subset="text").distinct().toLocalIterator():
        if words := bytes(text).translate(_NORMALISATION_TABLE).split():
            if block and n_words + len(words) > block_words:
                yield block
                block, n_words = [], 0
            block.append(Item(item_id, words, thresholds.window(len(words))))
            n_words += len(words)
    yield block


def _remove_word_ranges(text: bytes, word_ranges: list[tuple[int, int]]) -> str:
    spans = [
        word.span() for word in _WORD.finditer(text.translate(_NORMALISATION_TABLE))
    ]
    keep_starts = [0, *(spans[end - 1][1] for _, end in word_ranges)]
    keep_ends = [*(spans[start][0] for start, _ in word_ranges), len(text)]
    return REMOVAL_MARKER.join(
        text[a:b].decode(errors="replace") for a, b in zip(keep_starts, keep_ends)
    )


def _scan_text(
    text: bytes, automaton: SuffixAutomaton, prior_matches: dict | None
) -> dict:
    words = text.translate(_NORMALISATION_TABLE).split()
    longest_match, ranges, item_ids = automaton.scan(words)
    if prior_matches:
        longest_match = max(longest_match, prior_matches["longest_match"])
        ranges = merge_ranges([*ranges, *prior_matches["word_ranges"]])
        item_ids.update(prior_matches["item_ids"])
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in ranges),
        "longest_match": longest_match,
        "word_ranges": ranges,
        "item_ids": sorted(item_ids - {None}),
        "clean_text": _remove_word_ranges(text, ranges) if ranges else None,
    }


def _scan_block(
    docs: DataFrame, automaton: Broadcast, prior_matches: DataFrame | None
) -> DataFrame:
    """Scan documents for one block of items, merging in the matches from previous blocks."""

    @F.arrow_udf(_RESULT_SCHEMA)
    def scan_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, matches in batches:
            for row_slice in iter_slices(texts):
                rows = zip(
                    to_utf8_bytes(texts[row_slice]), matches[row_slice].to_pylist()
                )
                yield pa.array(
                    [_scan_text(t, automaton.value, m) for t, m in rows],
                    _ARROW_RESULT_TYPE,
                )

    key_col = unique_column_name(docs, "key")
    matches_col = unique_column_name(docs, "found")
    if prior_matches is None:
        with_matches = docs.withColumn(
            matches_col, F.lit(None).cast(f"struct<{_MATCH_FIELDS}>")
        )
    else:
        with_matches = docs.join(
            prior_matches.toDF(key_col, matches_col),
            document_key() == F.col(key_col),
            "left",
        )
    return with_struct_fields(with_matches, scan_texts("text", matches_col)).drop(
        key_col, matches_col
    )


def _scan_all_blocks(docs: DataFrame, blocks: Iterator[list[Item]]) -> DataFrame | None:
    """Return matches per document, broadcasting one block at a time, or None without blocks."""
    block_results = []
    for block in blocks:
        automaton = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(block))
        scanned = _scan_block(docs, automaton, None).withColumn("key", document_key())
        block_matches = scanned.select(
            "key", "longest_match", "word_ranges", "item_ids"
        )
        block_results.append(materialize(block_matches))
        automaton.destroy()
    if not block_results:
        return None
    array_aggs = (
        F.flatten(F.collect_set(name)).alias(name)
        for name in ("word_ranges", "item_ids")
    )
    matches = F.struct(F.max("longest_match").alias("longest_match"), *array_aggs)
    return repartition_for_skew_join(
        reduce(DataFrame.union, block_results).groupBy("key").agg(matches)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    block_words: int = 250_000,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark's (``item_id``, ``text``) rows.

    Adds ``n_words``; ``word_ranges``, the [start, end) word indices of matches that meet the
    thresholds; ``n_hit``, the number of words in those ranges; the matched ``item_ids``, sorted as
    strings; ``longest_match`` in words, regardless of the thresholds; and ``clean_text``, with each
    range replaced by ``REMOVAL_MARKER``. ``block_words`` limits the broadcast size and does not
    affect the results.

    A null or empty text has no words and is left unchanged. Each row is scanned in full and
    independently, regardless of its id. Items without words match nothing; matches of items with a
    null id are removed but not listed; duplicate item ids are listed once.
    """
    ship_library(docs.sparkSession)
    blocks = _iter_benchmark_blocks(benchmark, thresholds, block_words)
    first_automaton = docs.sparkSession.sparkContext.broadcast(
        SuffixAutomaton(next(blocks))
    )
    scanned = _scan_block(docs, first_automaton, _scan_all_blocks(docs, blocks))
    return scanned.withColumn("clean_text", F.coalesce("clean_text", "text"))
