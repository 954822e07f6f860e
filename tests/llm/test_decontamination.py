"""Test the positional index against a brute-force scan."""

import random
import re

import pytest

from tabrisk.llm import queries, sql
from tabrisk.llm.decontamination import measure_contamination, drop_contaminated
from tabrisk.llm.positional_index import PositionalIndex
from tests.llm.corpora import generate_prose, table
from tests.support import assert_matches_sql, assert_rows

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_occurrences(words, phrase, slack):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining, end = list(phrase), start
        while remaining and end < min(start + len(phrase) + slack, len(words)):
            remaining = remaining[1:] if words[end] == remaining[0] else remaining
            end = end + 1
        if not remaining:
            yield range(start, end)


def brute_force_contamination(rows, items, window, slack):
    phrases = [
        (item_id, words[start : start + window])
        for item_id, text in items
        for words in [split_words(text)]
        for start in range(max(len(words) - window + 1, bool(words)))
    ]
    for doc_id, text in rows:
        words = split_words(text)
        matches = [
            (item_id, span)
            for item_id, phrase in phrases
            for span in find_occurrences(words, phrase, slack)
        ]
        matched_positions = {position for _, span in matches for position in span}
        yield doc_id, len(words), len(matched_positions), sorted(
            {item_id for item_id, _ in matches} - {None}
        )


def generate_small_vocab_rows(count, max_words, seed):
    rng = random.Random(seed)
    lengths = [rng.randint(0, max_words) for _ in range(count)]
    return list(
        enumerate(" ".join(rng.choices("aaabbcde", k=length)) for length in lengths)
    )


@pytest.mark.parametrize("window, slack", [(5, 0), (1, 0), (6, 2), (1_000, 1)])
def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path, window, slack):
    rows = generate_small_vocab_rows(300, 40, 1)
    items = [item for item in generate_small_vocab_rows(30, 14, 2) if len(item[1]) > 5]
    PositionalIndex.build(
        table(spark, rows), str(tmp_path / "index"), segment_bytes=900
    )
    result = measure_contamination(
        PositionalIndex(spark, str(tmp_path / "index")),
        table(spark, items, ITEM_SCHEMA),
        window,
        slack,
    )
    assert_rows(result, brute_force_contamination(rows, items, window, slack))


def test_search_returns_match_positions_with_minimal_block_size(spark, tmp_path):
    index = PositionalIndex.build(
        table(spark, [(7, "x one two three x one, TWO")]), str(tmp_path / "index")
    )
    items = table(
        spark, [(1, "one two three"), (2, "x"), (3, "..."), (4, "absent")], ITEM_SCHEMA
    )
    matches = index.search(items, window=2, block_bytes=1).select(
        "id", "item_id", "start", "end"
    )
    assert_rows(matches, [(7, 1, 1, 4), (7, 1, 5, 7), (7, 2, 0, 1), (7, 2, 4, 5)])


def test_edge_case_rows(spark, many_partitions, tmp_path):
    passage = " ".join(f"w{i}" for i in range(12))
    items = [
        (10, passage),
        (10, passage),
        (9, passage[3:]),
        (None, "Étude 7"),
        (3, None),
        (4, ""),
        (5, "a " * 30),
    ]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, passage.upper().replace(" ", "_\n")),
            (4, "clean"),
            (None, passage),
        ],
        *[
            (5, "ÉTUDE-7"),
            (5, "ÉTUDE-7"),
            (6, "étude 7"),
            (7, passage[:26]),
            (8, passage[26:]),
        ],
        *[(9, f"{generate_prose(1, 200_000)} {passage}"), (10, "a " * 3_000)],
    ]
    documents = table(spark, rows)
    benchmark = table(spark, items, ITEM_SCHEMA)
    index = PositionalIndex.build(documents, str(tmp_path / "index"))
    assert_rows(
        measure_contamination(index, benchmark),
        brute_force_contamination(rows, items, 10, 0),
    )
    clean_df = documents.filter("doc_id IN (1, 2, 3, 6, 7, 8) OR text = 'clean'")
    assert_rows(drop_contaminated(documents, benchmark), clean_df)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_corpus_or_benchmark(spark, tmp_path, rows, items):
    index = PositionalIndex.build(table(spark, rows), str(tmp_path / "index"))
    assert_rows(
        measure_contamination(index, table(spark, items, ITEM_SCHEMA)),
        brute_force_contamination(rows, items, 10, 0),
    )


def test_query_matches_reference_sql(spark, medium):
    result = queries.benchmark_contamination(spark, medium)
    assert_matches_sql(result, sql.BENCHMARK_CONTAMINATION, medium)
    assert not result.filter("contaminated").isEmpty()


@pytest.mark.parametrize(
    "filter_words", [1, 1_000], ids=["full filter", "roomy filter"]
)
def test_filter_false_positives_are_not_dropped(spark, filter_words):
    leaked_text = generate_prose(0, 12)
    clean_rows = [(i, generate_prose(i, 20)) for i in range(1, 200)]
    contaminated_rows = [
        (doc_id, f"{text} {leaked_text}") for doc_id, text in clean_rows
    ]
    benchmark = table(spark, [(1, leaked_text)], ITEM_SCHEMA)
    result = drop_contaminated(
        table(spark, [*clean_rows, *contaminated_rows]),
        benchmark,
        filter_words=filter_words,
    )
    assert_rows(result.select("doc_id", "text"), clean_rows)
