"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the
last return the ``documents`` table's columns; other columns are ignored. Documents whose text is,
or becomes, null or blank are dropped. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbclock.llm.decontamination import find_contamination
from kerbclock.llm.line_templates import drop_recurring_lines
from kerbclock.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from kerbclock.llm.quality import evaluate_quality
from kerbclock.llm.queries import PIECE_MODEL, tokenizer_file
from kerbclock.llm.sentence_pieces import SentencePieceTokenizer, encode_documents
from kerbclock.llm.tables import read_corpus_table, read_documents
from kerbclock.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _apply_clean_text(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``clean_text``, dropping documents where it is blank."""
    return docs.filter(docs.clean_text.rlike(r"\S")).selectExpr(
        "doc_id",
        "clean_text AS text",
        "lang",
        "source",
        "if(clean_text = text, n_chars, length(clean_text)) AS n_chars",
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or atypical of their language."""
    return evaluate_quality(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate recurring line templates, keeping each only in its first document."""
    return _apply_clean_text(drop_recurring_lines(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(docs, group_near_duplicates(docs))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop mostly contaminated documents."""
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _apply_clean_text(contamination.filter("2 * n_hit <= n_words"))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with seeded BPE dropout, adding ``token_ids`` and their count ``n_tokens``."""
    tokenizer = SentencePieceTokenizer(spark, tokenizer_file(PIECE_MODEL))
    return encode_documents(docs.select(*DOCUMENT_COLUMNS), tokenizer)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on a folder's documents, materializing each as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
