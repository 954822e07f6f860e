"""End-to-end tests for every corpus subcommand. The URLs and the archive are synthetic."""

import pytest

from tabrisk.llm.cli import main
from tabrisk.llm.tokenizing import tokenizer_path
from tabrisk.llm.warc import read_warc
from tabrisk.sources.tables import table_path
from tests.llm.corpora import table
from tests.support import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_and_read_output(command, *inputs, options=()):
        output_path = str(tmp_path / command)
        main([command, *map(str, inputs), output_path, *options])
        return (
            read_warc(spark, output_path)
            if "warc" in command
            else spark.read.parquet(output_path)
        )

    return run_and_read_output


@pytest.fixture
def documents(small):
    return table_path(small, "documents")


def test_tokenization_jobs(spark, run, documents, tmp_path):
    encoded = run("encode", documents, tokenizer_path())
    decoded = run("decode", tmp_path / "encode", tokenizer_path())
    assert_rows(
        decoded.select("doc_id", "decoded"),
        spark.read.parquet(documents).select("doc_id", "text"),
    )
    counts = run("count-tokens", documents, tokenizer_path(), tmp_path / "cache")
    assert_rows(counts.drop("n_bytes"), encoded.selectExpr("doc_id", "size(token_ids)"))


def test_document_annotation_jobs(spark, run, small, documents, tmp_path):
    model_dir = str(tmp_path / "models")
    main(["fit-quality", documents, table_path(small, "labels"), model_dir])
    main(["fit-languages", documents, model_dir])
    run("index", documents)
    results_by_condition = {
        "predicted = 0": run("quality", documents, model_dir),
        "lang_pred = 'fr'": run("languages", documents, model_dir),
        "size(notices) > 0": run("licences", documents),
        "component_id < doc_id": run("near-duplicates", documents),
        "n_hit > 0": run(
            "contamination",
            tmp_path / "index",
            table_path(small, "benchmark"),
            options=["--slack", "1"],
        ),
    }
    for condition, df in results_by_condition.items():
        assert (
            0
            < df.filter(condition).count()
            < df.count()
            == spark.read.parquet(documents).count()
        )


def test_vector_url_and_archive_jobs(spark, run, small, tmp_path):
    embeddings = table_path(small, "embeddings")
    neighbors = run("nearest", embeddings, embeddings, options=["-k", "2"])
    assert neighbors.count() == 2 * spark.read.parquet(embeddings).count()

    labels = [("http://casino.example/", "block"), ("http://news.example/", "allow")]
    table(spark, labels, "url string, verdict string").write.parquet(
        str(tmp_path / "labels")
    )
    main(["fit-urls", str(tmp_path / "labels"), str(tmp_path / "models")])
    classified_df = run(
        "urls",
        table_path(small, "pages"),
        tmp_path / "models",
        options=["--block", "org", "net/en/"],
    )
    assert_rows(
        classified_df.select("rule", "verdict").dropna().distinct(),
        [("org", "block"), ("net/en/", "block")],
    )

    (tmp_path / "old.arc").write_bytes(
        b"dns:a.example 192.0.2.1 19961104142103 text/dns 2\nhi\n"
    )
    assert_rows(
        run("arc-to-warc", tmp_path / "old.arc").select("record_type", "payload"),
        [("resource", b"hi")],
    )
