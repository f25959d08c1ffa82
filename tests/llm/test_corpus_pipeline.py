import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from kerbclock.llm.decontamination import REMOVAL_MARKER
from kerbclock.llm.queries import PIECE_MODEL, tokenizer_file
from kerbclock.llm.tables import CORPUS_TABLES
from kerbclock.sources.scratch import materialize
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    mutate_text,
    generate_prose,
    with_clashing_columns,
)

FOOTER = "Subscribe to the newsletter for more"
QUESTION = generate_prose("question", 30)[:-1]
OTHER_QUESTION = generate_prose("other question", 40)
UNIQUE_TEXTS = {doc_id: generate_prose(doc_id, 200) for doc_id in range(20)} | {
    20: generate_prose(20, 50_000)
}
TEXTS = {
    **UNIQUE_TEXTS,
    **{doc_id: f"{UNIQUE_TEXTS[doc_id]}\n{FOOTER}" for doc_id in (1, 2, 3)},
    4: f"{UNIQUE_TEXTS[4]} {QUESTION}?",
    30: UNIQUE_TEXTS[5].upper(),
    31: "too short",
    32: None,
    33: "",
    34: UNIQUE_TEXTS[6],
    35: mutate_text(UNIQUE_TEXTS[7], 0, 3),
    36: OTHER_QUESTION,
    **dict.fromkeys((37, 38), generate_prose("shorter than a passage", 45)),
}


@pytest.fixture
def data_dir(spark, tmp_path):
    items = [(1, QUESTION), (2, OTHER_QUESTION), (3, None)]
    benchmark = spark.createDataFrame(items, CORPUS_TABLES["benchmark"])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_or_modifies_only_expected_documents(spark, data_dir):
    null_id_text = generate_prose("nameless", 100)
    docs = make_documents(
        spark, [*TEXTS.items(), (8, UNIQUE_TEXTS[8]), (None, null_id_text, None)]
    )
    expected_texts = {**TEXTS, None: null_id_text}
    expected_changes = [
        ({30, 31, 32, 33}, {}),
        ({34}, {2: UNIQUE_TEXTS[2], 3: UNIQUE_TEXTS[3]}),
        ({35, 38}, {}),
        ({36}, {4: f"{UNIQUE_TEXTS[4]} {REMOVAL_MARKER}?"}),
        (set(), {}),
    ]
    for (name, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes, strict=True
    ):
        assert docs.dtypes == make_documents(spark, []).dtypes
        docs = materialize(stage(spark, with_clashing_columns(docs), data_dir))
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in dropped_ids
        } | updated_texts
        assert {
            row.doc_id: row.text for row in collect_by_id(docs).values()
        } == expected_texts, name

    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    assert docs.count() == len(expected_texts)
    for row in docs.collect():
        assert (tokenizer.decode(row.token_ids), row.n_chars) == (
            row.text,
            len(row.text),
        )


def test_handles_empty_corpus(spark, data_dir):
    make_documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir)
    assert result.collect() == []
    assert result.columns == [
        *corpus_pipeline.DOCUMENT_COLUMNS,
        "token_ids",
        "n_tokens",
    ]
