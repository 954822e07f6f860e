"""Test BPE and token counts against the reference tokenizer libraries."""

import hashlib
import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabrisk.llm import queries
from tabrisk.llm.bpe import ByteBpe, UnsupportedTokenizer
from tabrisk.llm.token_counts import TokenCountCache, count_tokens
from tabrisk.llm.tokenizing import (
    decode_tokens,
    encode_and_decode,
    encode_texts,
    load_bpe,
    tokenizer_path,
)
from tabrisk.sources.tables import table_path
from tests.llm.corpora import generate_prose, table
from tests.support import assert_rows, collect_plan_nodes, get_executed_plan, to_tuples

BPE = load_bpe(tokenizer_path())
LIBRARY = tokenizers.Tokenizer.from_file(tokenizer_path())
FRAGMENTS = [
    *"ast'1!é²中😀\x00\x1c\x85\xa0\u3000\u0301\n\t",
    " ",
    "  ",
    "re",
    "'ll",
    "aaa",
    "<|",
    "<|endoftext|>",
]
EDGE_CASE_ROWS = [
    *enumerate(
        [
            None,
            "",
            " ",
            "it's<|endoftext|> here ",
            "a" * 100_001,
            generate_prose(1, 400_000),
            "same",
            "same",
        ]
    ),
    *[(7, "same"), (None, "no id")],
]


def get_reference_token_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
        min_size=1,
    )
)
def test_encode_matches_reference_and_round_trips(texts):
    encoded = BPE.encode(pa.array(["before", *texts])[1:])
    assert encoded.to_pylist() == list(map(get_reference_token_ids, texts))
    assert BPE.decode(encoded).to_pylist() == texts


def test_unicode_pretokenization_matches_reference():
    characters = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"{character}'s" for character in characters)
    assert BPE.encode(pa.array([text]))[0].as_py() == get_reference_token_ids(text)


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters, "aeo", "01", "-=_*.#", "中文字の的"]
)
def test_encode_matches_reference_for_long_words(alphabet):
    rng = random.Random(alphabet)
    texts = [
        "".join(rng.choice(alphabet) * rng.choice(run_lengths) for _ in range(n_runs))
        for run_lengths, n_runs in [
            ([1], 20_000),
            ([1, 2, 3], 5_000),
            ([1, 1, 2, 127, 128, 385, 1_001], 200),
        ]
    ]
    assert BPE.encode(pa.array(texts)).to_pylist() == list(
        map(get_reference_token_ids, texts)
    )


def test_merge_passes_grow_sublinearly_with_word_length(monkeypatch):
    original_ranks, pass_counts = ByteBpe._ranks, []

    def count_rank_lookups(*args):
        pass_counts[-1] += 1
        return original_ranks(*args)

    monkeypatch.setattr(ByteBpe, "_ranks", count_rank_lookups)
    for length in (2_000, 200_000):
        pass_counts.append(0)
        BPE.encode(
            pa.array(
                ["".join(random.Random(1).choices(string.ascii_letters, k=length))]
            )
        )
    assert pass_counts[1] < 2 * pass_counts[0]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.one_of(st.integers(0, 255), st.integers(50_200, 50_300))),
        min_size=1,
    )
)
def test_decode_matches_reference(token_sequences):
    decoded = BPE.decode(pa.array([[1], *token_sequences], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == LIBRARY.decode_batch(
        token_sequences, skip_special_tokens=False
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(UnsupportedTokenizer):
        load_bpe(tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_encodes_and_decodes_each_dataframe_row(spark, rows):
    documents_df = table(spark, rows)
    expected = [
        (doc_id, get_reference_token_ids(text), text or "") for doc_id, text in rows
    ]
    for result_df in (
        decode_tokens(encode_texts(documents_df, BPE), BPE),
        encode_and_decode(documents_df, BPE),
    ):
        assert result_df.columns == documents_df.columns
        actual = to_tuples(result_df.select("doc_id", "token_ids", "decoded").toArrow())
        assert sorted(actual, key=lambda row: str(row[0])) == expected


def test_handles_null_token_ids_and_invalid_utf8(spark):
    token_ids_df = table(spark, [(None,), ([None, 64, -1],)], "ids array<int>")
    assert_rows(
        decode_tokens(token_ids_df, BPE, "ids").select("decoded"), [("",), ("a",)]
    )
    # These bytes are deliberately not UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff").cast("string").alias("text")
    )
    assert encode_and_decode(invalid_utf8_df, BPE).first().decoded == "a\ufffd"


def test_queries_match_reference_tokenizer(spark, medium):
    documents = to_tuples(
        pq.read_table(table_path(medium, "documents"), columns=["doc_id", "text"])
    )
    encoded = [
        (doc_id, text, get_reference_token_ids(text)) for doc_id, text in documents
    ]
    round_trip_df = queries.bpe_round_trip(spark, medium)
    expected_digests = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert_rows(round_trip_df, expected_digests)
    assert get_executed_plan(round_trip_df).count("in_slices(") == 1
    expected_counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 1_024)
        for doc_id, text, ids in encoded
    ]
    assert_rows(queries.token_counts(spark, medium), expected_counts)


@pytest.mark.parametrize("filter_words", [1, 100])
def test_encodes_only_distinct_cache_misses(
    spark, many_partitions, tmp_path, events, filter_words
):
    for rows in (
        [],
        EDGE_CASE_ROWS,
        [(1, "same"), (2, "new"), (3, "new")],
        [(4, "new")],
    ):
        cache = TokenCountCache(spark, str(tmp_path), tokenizer_path())
        counts_df = count_tokens(table(spark, rows), cache, filter_words=filter_words)
        assert_rows(
            counts_df,
            [
                (doc_id, len((text or "").encode()), len(get_reference_token_ids(text)))
                for doc_id, text in rows
            ],
        )
    assert [event["texts"] for event in events("token_cache_misses")] == [0, 7, 1, 0]
    assert spark.read.parquet(str(tmp_path)).count() == 8


@pytest.mark.parametrize(
    "filter_words",
    [1, 12, 1_000],
    ids=["full filters", "crowded filters", "roomy filters"],
)
def test_encodes_each_distinct_text_once_across_batches(
    spark, many_partitions, tmp_path, filter_words
):
    texts = [generate_prose(seed, 5) for seed in range(600)]
    cache = TokenCountCache(spark, str(tmp_path), tokenizer_path())
    for batch in (texts[:200], [*texts[100:], *texts[150:400]]):
        counts_df = count_tokens(
            table(spark, list(enumerate(batch))), cache, filter_words=filter_words
        )
        assert_rows(
            counts_df.drop("n_bytes"),
            [
                (doc_id, len(get_reference_token_ids(text)))
                for doc_id, text in enumerate(batch)
            ],
        )
    assert spark.read.parquet(str(tmp_path)).count() == len(texts)


def test_hashes_text_once_per_scan(spark, small, many_partitions, tmp_path):
    documents_df = spark.read.parquet(table_path(small, "documents"))
    cache = TokenCountCache(spark, str(tmp_path / "cache"), tokenizer_path())
    nodes = [
        node["simpleString"]
        for node in collect_plan_nodes(
            spark, lambda: count_tokens(documents_df, cache), tmp_path
        )
    ]
    n_scans = sum(node.startswith("FileScan") and "text#" in node for node in nodes)
    assert sum(node.count("sha2(") for node in nodes) == n_scans == 3


def test_caches_normalised_text_counts_per_tokenizer(spark, tmp_path):
    text = "Unbelievably, 12345 <s> tokens differ"
    word_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    sentencepiece_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )
    expected = {
        "byte_bpe_50k.json": len(get_reference_token_ids(text)),
        "word_bpe_49k.json": len(word_tokenizer.encode(text, add_special_tokens=False)),
        "piece_bpe_32k.model": len(sentencepiece_tokenizer.encode(text)),
    }
    for name, n_tokens in expected.items():
        cache = TokenCountCache(spark, str(tmp_path), tokenizer_path(name))
        counts_df = count_tokens(
            table(spark, [(1, text), (2, f"  {text} ")]), cache, normalise=F.trim
        )
        assert_rows(counts_df, [(1, len(text), n_tokens), (2, len(text), n_tokens)])
        assert cache.counts().count() == 1
