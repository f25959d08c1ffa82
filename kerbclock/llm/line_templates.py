"""Dropping lines whose template recurs across documents, with built-in functions only.

Lines are parsed as Drain parses logs (He et al., ICWS 2017). Tokens that look like values are
masked, and a tree of fixed depth sends each line to a leaf by its token count and leading tokens.
Drain then generalises the lines of a leaf one by one, so its result depends on their order. Here
they vote instead: a token is a variable field if too few of the leaf's lines have it at its place,
or few compared with the rest of its own line. The values of a field gain votes as a corpus grows,
but so do the words around them, so a template is found whatever its size or that of its leaf.

The tree is never built. A path through it is a grouping key, so a leaf of any size is only ever
aggregated or joined, and its lines are never compared in pairs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.frames import evaluate_once, repartition_for_skew_join
from kerbclock.llm.columns import (
    document_key,
    let,
    unique_column_name,
    with_struct_fields,
)
from kerbclock.sources.scratch import materialize_lookup_table, materialize

WILDCARD = "<*>"
# A token with a digit, an at sign or a URL scheme in it is taken for a value.
_VARIABLE_INDICATOR = "[0-9@]|://"
_VARIABLE_PATTERN = f"(?<![^ ])[^ ]*?(?:{_VARIABLE_INDICATOR})[^ ]*"
_LITERAL_WORD = r"\p{L}"
_SHAPE_KEYS = ["leaf", "shape"]
_TEMPLATE_KEYS = ["leaf", "template"]


@dataclass(frozen=True)
class TemplateRules:
    """How lines are generalised, and when a template recurs.

    ``leading_tokens`` is the depth of the tree below the token count. The vote generalises a line
    only if it leaves ``min_similarity`` of the tokens. A token is fixed, and a template recurs,
    from ``min_documents`` on. A line's *frame* is the ``min_similarity`` of its tokens with most
    votes. A token with at most ``max_field_share`` of the votes of each of these is never fixed.

    Two documents can share a short line by chance, but not a *passage*: one line or several in a
    row, blank ones aside, with ``min_passage_words`` in all. Its lines recur from two documents on.
    """

    leading_tokens: int = 3
    min_similarity: float = 0.7
    min_documents: int = 3
    max_field_share: float = 0.5
    min_passage_words: int = 51


def _mask_variables(line: Column) -> Column:
    """The line's tokens between single spaces, with values masked unless no word would be left."""
    spaced = F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))

    def mask(plain: Column) -> Column:
        with_a_word = let(
            F.regexp_replace(plain, _VARIABLE_PATTERN, WILDCARD),
            lambda masked: F.when(masked.rlike(_LITERAL_WORD), masked),
        )
        return F.coalesce(F.when(plain.rlike(_VARIABLE_INDICATOR), with_a_word), plain)

    return let(spaced, mask)


def _line_shapes(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Each line that isn't blank, as the hashes of its ``leaf`` and its masked ``shape``."""
    keyed = docs.select("doc_id", "text", document_key().alias("document"))
    numbered = F.transform(
        F.split("text", "\n"),
        lambda line, at: F.struct(line.alias("line"), at.alias("line_no")),
    )
    worded = F.filter(numbered, lambda entry: entry["line"].rlike(r"[^\x20\x09-\x0D]"))
    lines = keyed.select("doc_id", "document", F.posexplode(worded))
    lines = lines.withColumn(
        "masked", evaluate_once(_mask_variables(F.col("col.line")))
    )
    n_spaces = F.expr("octet_length(masked) - octet_length(replace(masked, ' ', ''))")
    leaf = F.xxhash64(n_spaces, F.substring_index("masked", " ", rules.leading_tokens))
    return lines.select(
        "doc_id",
        "document",
        "col.line_no",
        F.col("pos").alias("position"),
        (n_spaces + 1).alias("n_words"),
        leaf.alias("leaf"),
        F.xxhash64("masked").alias("shape"),
    )


def _get_candidate_tokens(
    docs: DataFrame, lines: DataFrame, rules: TemplateRules
) -> DataFrame:
    """The token hashes of each shape whose leaf has other shapes, and lines enough for a vote."""
    shapes = lines.groupBy(*_SHAPE_KEYS).agg(
        F.count("*").alias("support"),
        F.min(F.struct("document", "line_no")).alias("example"),
    )
    leaves = shapes.groupBy("leaf").agg(
        ((F.count("*") > 1) & (F.sum("support") >= rules.min_documents)).alias(
            "contested"
        )
    )
    contested = shapes.join(
        repartition_for_skew_join(leaves.filter("contested")), "leaf", "left_semi"
    )
    wanted = contested.groupBy("example.document").agg(
        F.collect_list(F.struct(*_SHAPE_KEYS, "support", "example.line_no")).alias(
            "wanted"
        )
    )

    def with_tokens(text_lines: Column) -> Column:
        def tokens(shape: Column) -> Column:
            masked = _mask_variables(text_lines[shape["line_no"]])
            return F.transform(
                F.split(masked, " "), lambda token, at: F.xxhash64(at, token)
            )

        return F.transform(
            "wanted", lambda shape: shape.withField("tokens", tokens(shape))
        )

    texts = docs.select(document_key().alias("document"), "text").join(
        materialize_lookup_table(wanted), "document"
    )
    return texts.select(F.inline(let(F.split("text", "\n"), with_tokens))).distinct()


def _infer_templates(contested: DataFrame, rules: TemplateRules) -> DataFrame:
    """The ``template`` of each shape in which the vote finds variable fields."""
    tokens = contested.select(
        *_SHAPE_KEYS,
        "support",
        F.size("tokens").alias("n_tokens"),
        F.explode("tokens").alias("token"),
    )
    votes = tokens.groupBy("leaf", "token").agg(F.sum("support").alias("votes"))
    backed = repartition_for_skew_join(
        votes.filter(F.col("votes") >= rules.min_documents)
    )
    shapes = (
        tokens.join(backed, ["leaf", "token"])
        .groupBy(*_SHAPE_KEYS, "n_tokens")
        .agg(
            F.sort_array(F.collect_list(F.struct("votes", "token")), asc=False).alias(
                "ranked"
            )
        )
    )
    frame_size = F.ceil(F.round(F.col("n_tokens") * rules.min_similarity, 6)).cast(
        "int"
    )
    frame_votes = F.get("ranked", F.greatest(frame_size - 1, F.lit(0)))["votes"]
    fixed = let(
        frame_votes * rules.max_field_share,
        lambda limit: F.filter("ranked", lambda token: token["votes"] > limit),
    )
    framed = shapes.filter(F.size("ranked") >= frame_size)
    remains = framed.withColumn("fixed", evaluate_once(fixed))
    template = F.xxhash64(F.sort_array("fixed.token")).alias("template")
    return remains.filter(F.size("fixed") < F.col("n_tokens")).select(
        *_SHAPE_KEYS, template
    )


def parse_lines(docs: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """Each line that isn't blank: ``doc_id``, ``line_no`` from 0, ``leaf`` and ``template``.

    Lines have the same template if they agree in both these hashes. ``document`` tells apart the
    texts of one id. ``position`` counts only lines that aren't blank; ``n_words`` is the length.
    """
    lines = materialize(_line_shapes(docs, rules).distinct())
    contested = materialize(_get_candidate_tokens(docs, lines, rules))
    parsed = lines.join(
        materialize_lookup_table(_infer_templates(contested, rules)),
        _SHAPE_KEYS,
        "left",
    )
    template = F.coalesce("template", "shape").alias("template")
    return parsed.select(
        "doc_id", "document", "line_no", "position", "n_words", "leaf", template
    )


def _find_recurring_lines(
    parsed: DataFrame, rules: TemplateRules, keep_first: bool
) -> DataFrame:
    """For each ``document`` that loses lines, their numbers."""
    owner = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "document")
    uses = parsed.select(
        *_TEMPLATE_KEYS, "line_no", "position", "n_words", owner.alias("owner")
    )
    templates = (
        uses.select(*_TEMPLATE_KEYS, "owner")
        .distinct()
        .groupBy(*_TEMPLATE_KEYS)
        .agg(F.count("*").alias("n_documents"), F.min("owner").alias("first"))
    )
    common = F.col("n_documents") >= rules.min_documents
    shared = uses.join(
        repartition_for_skew_join(
            templates.filter(common | (F.col("n_documents") > 1))
        ),
        _TEMPLATE_KEYS,
    )
    if keep_first:
        shared = shared.filter("owner != first")
    in_order = Window.partitionBy("document").orderBy("position")
    dropped = (
        shared.withColumn("document", F.col("owner.document"))
        .withColumn("run", F.col("position") - F.row_number().over(in_order))
        .withColumn(
            "run_words", F.sum("n_words").over(Window.partitionBy("document", "run"))
        )
        .filter(common | (F.col("run_words") >= rules.min_passage_words))
    )
    numbers = F.sort_array(F.collect_list("line_no")).alias("line_numbers")
    return dropped.groupBy("document").agg(numbers)


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), keep_first: bool = True
) -> DataFrame:
    """Add ``clean_text``, without the lines of recurring templates; ``dropped_lines``; ``n_lines``.

    With ``keep_first``, the document with the smallest id keeps its lines of a template, so that
    nothing vanishes from the corpus. Null ids rank last, and a hash of the text settles a tie.

    Blank lines stay, as does the spelling of every line kept; a text that loses all is empty. A
    null text stays null and has no lines. Rows equal in id and text count as one document and get
    the same result. Lines and texts may have any length.
    """
    key = unique_column_name(docs, "key")
    numbers = unique_column_name(docs, "numbers")
    losses = materialize_lookup_table(
        _find_recurring_lines(parse_lines(docs, rules), rules, keep_first)
    )
    marked = docs.join(losses.toDF(key, numbers), document_key() == F.col(key), "left")

    def rewrite(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        shortened = F.array_join(F.transform(kept, lambda at: lines[at]), "\n")
        return F.struct(
            F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(numbers, F.array().cast("array<int>")).alias("dropped_lines"),
            F.coalesce(F.when(F.isnotnull(numbers), shortened), "text").alias(
                "clean_text"
            ),
        )

    return with_struct_fields(marked, let(F.split("text", "\n"), rewrite)).drop(
        key, numbers
    )
