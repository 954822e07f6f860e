"""Test the corpus pipeline with known cases for each stage. All documents are synthetic."""

import math

import pytest
import tokenizers

import corpus_pipeline
from tabrisk.llm.frames import materialize
from tabrisk.llm.tables import load_corpus_table
from tabrisk.llm.tokenizing import tokenizer_path
from tabrisk.sources.tables import table_path
from tests.llm.corpora import SYLLABLES, generate_prose, generate_spam, table
from tests.support import assert_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LEAKED_TEXT = generate_prose(700, 30)
CLEAN_ROWS = [
    *[
        (doc_id, generate_prose(doc_id, 150, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ],
    *[
        (90, generate_prose(90, 200_000), None),
        (None, generate_prose(91), "en"),
        (0, generate_prose(92), "de"),
    ],
]
LOW_QUALITY_ROWS = [(doc_id, generate_spam(doc_id), "en") for doc_id in range(100, 130)]
REMOVED_ROWS_BY_STAGE = {
    "quality": [*LOW_QUALITY_ROWS, (200, None, None), (201, "", "en")],
    "language": [(210, "12", "en"), (211, "да", None)],
    "near_duplicates": [
        CLEAN_ROWS[1],
        (220, *CLEAN_ROWS[2][1:]),
        (221, f"{CLEAN_ROWS[3][1]} the", "en"),
        (None, *CLEAN_ROWS[4][1:]),
    ],
    "decontamination": [
        (230, f"{generate_prose(230)} {LEAKED_TEXT} {generate_prose(231)}", "en")
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [
        *[(row[0], 1) for row in CLEAN_ROWS[:80]],
        *[(row[0], 0) for row in LOW_QUALITY_ROWS[:20]],
    ]
    tables = {
        "documents": table(
            spark,
            [
                *CLEAN_ROWS,
                *[row for rows in REMOVED_ROWS_BY_STAGE.values() for row in rows],
            ],
            DOCUMENT_SCHEMA,
        ),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, [(1, LEAKED_TEXT)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(corpus_dir, name))
    return corpus_dir


def test_each_stage_removes_only_expected_rows(spark, data_dir):
    documents_df = load_corpus_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, documents_df, data_dir), name)
        assert (
            filtered_df.schema == documents_df.schema
            and filtered_df.exceptAll(documents_df).isEmpty()
        )
        assert_rows(
            [row[:3] for row in documents_df.exceptAll(filtered_df).collect()],
            REMOVED_ROWS_BY_STAGE[name],
        )
        documents_df = filtered_df


def test_removes_same_rows_when_lookups_are_too_large_to_broadcast(
    spark, data_dir, many_partitions, monkeypatch
):
    monkeypatch.setattr(
        "tabrisk.operators.lookup._measured_bytes", lambda _df: math.inf
    )
    documents_df = table(
        spark,
        [
            *CLEAN_ROWS[:10],
            *REMOVED_ROWS_BY_STAGE["near_duplicates"],
            *REMOVED_ROWS_BY_STAGE["decontamination"],
        ],
        DOCUMENT_SCHEMA,
    )
    documents_df = documents_df.selectExpr(
        "*", "map('lang', lang) AS metadata", "parse_json('[1]') AS anything"
    )
    for stage in (
        corpus_pipeline.deduplicate_near_matches,
        corpus_pipeline.drop_benchmark_contamination,
    ):
        documents_df = materialize(stage(spark, documents_df, data_dir), "kept")
    assert_rows(documents_df.select("doc_id", "text", "metadata.lang"), CLEAN_ROWS[:10])


def test_run_tokenizes_clean_documents_and_skips_completed_stages(
    spark, data_dir, tmp_path, events
):
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path())
    encoded = [
        (doc_id, reference_tokenizer.encode(text).ids) for doc_id, text, _ in CLEAN_ROWS
    ]
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
        tokens_df = result_df.select("doc_id", "token_ids", "n_tokens", "lossless")
        assert_rows(
            tokens_df, [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
        )
    assert [event["stage"] for event in events("stage_finished")] == list(
        dict(corpus_pipeline.STAGES)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input_and_all_null_row(spark, data_dir, name, stage):
    assert not stage(spark, table(spark, [], DOCUMENT_SCHEMA), data_dir).collect()
    output_rows = stage(
        spark, table(spark, [(None, None, None)], DOCUMENT_SCHEMA), data_dir
    ).collect()
    assert len(output_rows) == (0 if name == "quality" else 1)
