"""Licence detection by Dice coefficient over word bigrams, using only built-in Spark functions.

A licence may be a whole document or a notice inside one, so the candidate passages are the whole
text, each paragraph, line and sentence, and each run of consecutive lines. Sets of sizes a and b
have a Dice coefficient of at most 2 * min(a, b) / (a + b), which prunes most templates, and often
all of them, by size alone. The same bound limits the length of a run and the number of template
bigrams a passage may be missing. A text missing more than that for every template is never split
into passages.

Templates are embedded in the query plan and each row is processed independently, with no shuffle.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbclock.llm.columns import let, text_or_empty, with_struct_fields
from kerbclock.llm.licence_templates import BUILT_IN_TEMPLATES, Template

# Copyright statements are stripped because names and years vary between copies of a licence.
_COPYRIGHT = r"copyright\W{1,4}(?:c\W{1,3})?[0-9]{4}[^\n]*?(?=all rights reserved|\n|$)"
_PARAGRAPH_BREAK = r"\n ?\n"
_SENTENCE_BREAK = r"[.!?]\s+(?=\p{Lu})"
_CATALOGUE_SCHEMA = "array<struct<licence string, bigrams array<string>>>"
_OPEN_RUNS_SCHEMA = (
    "array<struct<line int, start int, known array<string>, others array<string>>>"
)
_MATCHED_RUNS_SCHEMA = (
    "array<struct<licence string, dice double, passage string, start int, stop int>>"
)


def normalised(text: Column) -> Column:
    """Normalise text to lowercase words separated by single spaces, preserving line breaks.

    Also standardises the spelling of "license" and strips copyright statements.
    """
    lowercased = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    without_copyright = let(
        lowercased,
        lambda t: F.when(
            t.contains("copyright"), F.regexp_replace(t, _COPYRIGHT, "")
        ).otherwise(t),
    )
    return F.regexp_replace(
        without_copyright, r"(?! [\p{L}\p{N}])[^\p{L}\p{N}\n]+", " "
    )


def _all_bigrams(passage: Column) -> Column:
    """Return all word bigrams in a normalised passage, including duplicates."""

    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, i: F.concat(words[i], F.lit(" "), word)
        )

    single_line = F.replace(passage, F.lit("\n"), F.lit(" "))
    return let(F.array_remove(F.split(single_line, " "), ""), to_bigrams)


def _distinct_bigrams(passage: Column) -> Column:
    return F.array_distinct(_all_bigrams(passage))


def _build_catalogue(spark: SparkSession, templates: Sequence[Template]) -> list[dict]:
    """Compute each template's bigrams with the same expressions that are applied to documents."""
    templates_json = F.lit(json.dumps([template._asdict() for template in templates]))
    templates_df = spark.range(1).select(
        F.inline(
            F.from_json(templates_json, "array<struct<licence string, text string>>")
        )
    )
    bigrams_df = templates_df.select(
        "licence", _distinct_bigrams(normalised(F.col("text"))).alias("bigrams")
    )
    return [row.asDict() for row in bigrams_df.collect() if row.bigrams]


def _select_prefilter_bigrams(catalogue: list[dict], min_dice: float) -> list[str]:
    """Select bigrams such that every passage matching a template contains at least one of them.

    To reach a coefficient d, a passage must contain a fraction d / (2 - d) of a template's bigrams,
    so any subset larger than the remainder works. The longest bigrams are selected because they are
    the rarest in unrelated text.
    """
    selected = set()
    for template in catalogue:
        bigrams = sorted(template["bigrams"], key=len, reverse=True)
        min_overlap = math.ceil(round(len(bigrams) * min_dice / (2 - min_dice), 6))
        selected.update(bigrams[: len(bigrams) - min_overlap + 1])
    return sorted(selected)


def _vocabulary(catalogue: list[dict]) -> list[str]:
    return sorted({bigram for template in catalogue for bigram in template["bigrams"]})


def _max_template_size(catalogue: list[dict]) -> int:
    return max((len(template["bigrams"]) for template in catalogue), default=0)


def _best_match(bigrams: Column, catalogue: list[dict], min_dice: float) -> Column:
    """Return the closest template's ``licence`` and ``dice``, or null if none reaches ``min_dice``."""
    templates = F.from_json(F.lit(json.dumps(catalogue)), _CATALOGUE_SCHEMA)
    vocabulary = _vocabulary(catalogue)
    max_size = _max_template_size(catalogue)
    passage_size = F.size(bigrams)

    def dice(n_shared: Column, template_size: Column) -> Column:
        return F.try_divide(2 * n_shared, passage_size + template_size)

    def find_best_template(known: Column) -> Column:
        def passes_size_filter(template: Column) -> Column:
            template_size = F.size(template["bigrams"])
            return (
                dice(F.least(F.size(known), template_size), template_size) >= min_dice
            )

        def rank_template(template: Column) -> Column:
            n_shared = F.size(F.array_intersect(known, template["bigrams"]))
            rank = -dice(n_shared, F.size(template["bigrams"]))
            return F.struct(rank.alias("rank"), template["licence"].alias("licence"))

        def apply_threshold(best: Column) -> Column:
            match = F.struct(
                best["licence"].alias("licence"), (-best["rank"]).alias("dice")
            )
            return F.when(-best["rank"] >= min_dice, match)

        best = F.array_min(
            F.transform(F.filter(templates, passes_size_filter), rank_template)
        )
        return F.when(
            dice(F.size(known), F.size(known)) >= min_dice, let(best, apply_threshold)
        )

    # Only bigrams in the template vocabulary can be shared, which tightens the bounds.
    known = F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
    within_size_limit = (passage_size <= max_size) | (
        dice(F.lit(max_size), F.lit(max_size)) >= min_dice
    )
    return F.when(within_size_limit, let(known, find_best_template))


def _suppress_overlapping_matches(previous_runs: Column, new_runs: Column) -> Column:
    """Merge matched runs, deduplicating by passage and dropping runs mostly inside a better match.

    Otherwise a subset of a licence's lines could also be reported as a similar licence.
    """

    def is_suppressed(run: Column, other_runs: Column) -> Column:
        def suppresses_run(other: Column) -> Column:
            overlap = F.least(run["stop"], other["stop"]) - F.greatest(
                run["start"], other["start"]
            )
            return (other["dice"] > run["dice"]) & (
                2 * overlap > run["stop"] - run["start"]
            )

        return F.exists(other_runs, suppresses_run)

    def is_superseded(run: Column) -> Column:
        return is_suppressed(run, new_runs) | F.array_contains(
            new_runs["passage"], run["passage"]
        )

    merged = F.concat(
        F.filter(previous_runs, lambda run: ~is_superseded(run)),
        F.filter(
            new_runs,
            lambda run: ~is_suppressed(run, new_runs)
            & ~is_suppressed(run, previous_runs),
        ),
    )
    return F.when(F.size(new_runs) > 0, merged).otherwise(previous_runs)


def _find_matching_runs(
    lines: Column, catalogue: list[dict], min_dice: float
) -> Column:
    """Find the runs of consecutive normalised lines that match a template, in a single pass.

    Each run tracks its first ``line`` and that line's word offset in the text, ``start``. Its
    bigrams are split into ``known`` (in the template vocabulary) and ``others``. A run is pruned
    once it has too many bigrams to match any template, or no more bigrams than the next run.
    """
    vocabulary = _vocabulary(catalogue)
    max_size = _max_template_size(catalogue)
    max_extra = math.ceil(2 * max_size * (1 - min_dice) / min_dice)

    def named_struct(**columns: Column) -> Column:
        return F.struct(*(column.alias(name) for name, column in columns.items()))

    def count_bigrams(run: Column) -> Column:
        return F.array_size(run["known"]) + F.array_size(run["others"])

    def split_by_vocabulary(bigrams: Column) -> Column:
        return let(
            F.filter(bigrams, lambda bigram: bigram.isin(vocabulary)),
            lambda known: named_struct(
                known=known, others=F.array_except(bigrams, known)
            ),
        )

    def extend_run(run: Column, *bigram_sets: Column) -> Column:
        for field in ("known", "others"):
            added = F.concat(*(bigrams[field] for bigrams in bigram_sets))
            run = run.withField(field, F.array_union(run[field], added))
        return run

    def prune_runs(runs: Column) -> Column:
        def should_keep(run: Column, i: Column) -> Column:
            within_size_limit = (F.size(run["others"]) <= max_extra) & (
                count_bigrams(run) <= max_size + max_extra
            )
            return within_size_limit & ~count_bigrams(run).eqNullSafe(
                count_bigrams(F.get(runs, i + 1))
            )

        return F.filter(runs, should_keep)

    def process_line(state: Column, line_no: Column) -> Column:
        line = F.trim(lines[line_no])
        stop = state["n_words"] + F.size(F.array_remove(F.split(line, " "), ""))

        def update_runs(line_bigrams: Column, boundary_bigrams: Column) -> Column:
            new_run = named_struct(
                line=line_no,
                start=state["n_words"],
                known=line_bigrams.known,
                others=line_bigrams.others,
            )
            extended_runs = F.transform(
                state["open"],
                lambda run: extend_run(run, boundary_bigrams, line_bigrams),
            )
            return let(F.concat(extended_runs, F.array(new_run)), prune_runs)

        def match_run(run: Column) -> Column:
            run_text = F.array_join(
                F.slice(lines, run["line"] + 1, line_no - run["line"] + 1), "\n"
            )
            span = {
                "passage": F.btrim(run_text, F.lit(" \n")),
                "start": run["start"],
                "stop": stop,
            }
            bigrams = F.concat(run["known"], run["others"])
            n_known = F.size(run["known"])
            best = let(
                bigrams,
                lambda run_bigrams: _best_match(run_bigrams, catalogue, min_dice),
            )

            def add_span(match: Column) -> Column:
                match_with_span = named_struct(
                    licence=match["licence"], dice=match["dice"], **span
                )
                return F.when(match.isNotNull(), match_with_span)

            may_match = (
                F.try_divide(2 * n_known, count_bigrams(run) + n_known) >= min_dice
            )
            return F.when(may_match, let(best, add_span))

        def build_next_state(runs: Column) -> Column:
            new_matches = F.array_compact(F.transform(runs, match_run))
            return named_struct(
                open=runs,
                found=let(
                    new_matches,
                    lambda matches: _suppress_overlapping_matches(
                        state["found"], matches
                    ),
                ),
                last_word=F.substring_index(line, " ", -1),
                n_words=stop,
            )

        cross_line_bigrams = F.array(
            F.concat_ws(" ", state["last_word"], F.substring_index(line, " ", 1))
        )
        bigram_sets = F.transform(
            F.array(_distinct_bigrams(line), cross_line_bigrams), split_by_vocabulary
        )
        runs = let(bigram_sets, lambda sets: update_runs(sets[0], sets[1]))
        return F.when(line == "", state).otherwise(let(runs, build_next_state))

    initial_state = named_struct(
        open=F.array().cast(_OPEN_RUNS_SCHEMA),
        found=F.array().cast(_MATCHED_RUNS_SCHEMA),
        last_word=F.lit(""),
        n_words=F.lit(0),
    )
    line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    return F.aggregate(
        line_numbers,
        initial_state,
        process_line,
        lambda state: state["found"]["passage"],
    )


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = BUILT_IN_TEMPLATES,
    min_dice: float = 0.85,
) -> DataFrame:
    """Add each document's ``matches``, sorted ``licences``, and best ``licence`` and ``dice``.

    A match is a distinct normalised ``passage`` with the ``licence`` and ``dice`` of its closest
    template, provided the score reaches ``min_dice``. Matches are sorted by descending score, with
    ties broken by ascending licence. A text that is null or has fewer than two words has no matches
    and a null licence and dice. Each row is scanned in full and independently, regardless of its id.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    catalogue = _build_catalogue(docs.sparkSession, templates)
    prefilter_bigrams = _select_prefilter_bigrams(catalogue, min_dice)

    def extract_passages(text: Column) -> Column:
        paragraphs = F.split(text, _PARAGRAPH_BREAK)
        lines = F.split(text, "\n")
        sentences = F.transform(F.split(text_or_empty(), _SENTENCE_BREAK), normalised)
        runs = let(
            lines,
            lambda text_lines: _find_matching_runs(text_lines, catalogue, min_dice),
        )
        passages = F.concat(F.array(text), paragraphs, lines, sentences, runs)
        trimmed = F.transform(passages, lambda passage: F.btrim(passage, F.lit(" \n")))
        # Bypass the prefilter: a sentence can retain words stripped from the full text with a copyright line.
        has_copyright = F.lower(text_or_empty()).contains("copyright")
        may_match = has_copyright | F.exists(
            _all_bigrams(text), lambda bigram: bigram.isin(prefilter_bigrams)
        )
        return F.when(may_match, F.array_distinct(trimmed)).otherwise(F.array())

    def match_passage(passage: Column) -> Column:
        best = let(
            _distinct_bigrams(passage),
            lambda bigrams: _best_match(bigrams, catalogue, min_dice),
        )
        return let(best, lambda match: match.withField("passage", passage))

    def compare_by_dice_desc(left: Column, right: Column) -> Column:
        return F.signum(right["dice"] - left["dice"]).cast("int")

    def summarise_matches(matches: Column) -> Column:
        return F.struct(
            F.get(matches, 0)["licence"].alias("licence"),
            F.get(matches, 0)["dice"].alias("dice"),
            F.sort_array(F.array_distinct(matches["licence"])).alias("licences"),
            matches.alias("matches"),
        )

    all_matches = F.array_compact(
        F.transform(let(normalised(text_or_empty()), extract_passages), match_passage)
    )
    return with_struct_fields(
        docs,
        let(
            F.array_sort(F.sort_array(all_matches), compare_by_dice_desc),
            summarise_matches,
        ),
    )
