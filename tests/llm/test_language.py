"""Test rank-order language identification against a reference implementation and on held-out documents."""

import unicodedata
import zlib
from collections import Counter

import pandas as pd
import pytest

from tabrisk.llm import queries
from tabrisk.llm.language import (
    fit_language_profiles,
    identify_language,
    filter_by_language,
)
from tabrisk.sources.tables import table_path
from tests.llm.corpora import SYLLABLES, generate_prose, table
from tests.support import assert_rows

LABELLED_SCHEMA = "lang string, text string"
CHINESE = "".join(map(chr, range(0x4E00, 0x5000)))
EXAMPLES = [
    *[
        (name, generate_prose(seed, 200, name))
        for name in SYLLABLES
        for seed in range(5)
    ],
    ("zh", CHINESE),
]


def build_reference_profile(texts, size, tie_breaker):
    counts = Counter()
    for text in texts:
        letters = "".join(
            char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
            for char in text
        )
        for word in (f" {word} " for word in letters.split()):
            counts.update(
                word[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(word) - n + 1)
            )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], tie_breaker(ngram)))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def identify_language_reference(text, profiles):
    doc_profile = build_reference_profile(
        [text], 300, lambda ngram: (len(ngram), ngram)
    )
    distance, language = min(
        (
            sum(
                abs(profile[ngram] - rank) if ngram in profile else 1_000
                for ngram, rank in doc_profile.items()
            ),
            language,
        )
        for language, profile in profiles.items()
    )
    return language, 1 - distance / (1_000 * len(doc_profile))


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(
        table(
            spark,
            [*EXAMPLES, (None, "zzz"), ("xx", None), ("yy", "12")],
            LABELLED_SCHEMA,
        )
    )


def test_distances_match_reference_implementation(spark, profiles):
    reference_profiles = {
        name: build_reference_profile(
            [text for language, text in EXAMPLES if language == name], 1_000, str
        )
        for name in dict(EXAMPLES)
    }
    texts = [
        generate_prose(90 + num_words, num_words, name)
        for name in SYLLABLES
        for num_words in (1, 4, 60, 2_000)
    ]
    texts += ["THE, İ and 3 e\u0301AU!", "a", CHINESE[:40], "неизвестно", "\U00020000x"]
    result = identify_language(table(spark, list(enumerate(texts))), profiles)
    expected = [
        (doc_id, *identify_language_reference(text, reference_profiles))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(result.select("doc_id", "lang_pred", "score"), expected)


def test_handles_edge_case_rows_and_scores_full_text(spark, profiles):
    mostly_french_text = (
        f"{generate_prose(1, 20_000)} {generate_prose(2, 400_000, 'fr')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ²!\u0301"),
        (4, mostly_french_text),
        (5, "неизвестно"),
        *[(None, "the")] * 2,
    ]
    documents = table(spark, rows)
    result = identify_language(documents, profiles)
    assert result.columns == documents.columns
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "fr"),
        (5, "de"),
        (None, "en"),
        (None, "en"),
    ]
    assert_rows(result.select("doc_id", "lang_pred"), expected)
    assert_rows(
        filter_by_language(documents, profiles),
        documents.where("doc_id = 4 OR doc_id IS NULL"),
    )
    assert_rows(
        filter_by_language(documents, profiles, ["en"]),
        documents.where("doc_id IS NULL"),
    )


def test_empty_tables_and_too_many_languages(spark, profiles):
    empty_profiles = fit_language_profiles(table(spark, [], LABELLED_SCHEMA))
    assert_rows(
        identify_language(table(spark, [(1, "the")]), empty_profiles).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )
    assert identify_language(table(spark, []), profiles).isEmpty()
    with pytest.raises(ValueError, match="More than 3 languages"):
        fit_language_profiles(table(spark, EXAMPLES, LABELLED_SCHEMA), max_languages=3)


def test_accuracy_on_held_out_documents(spark, medium):
    result = (
        queries.document_languages(spark, medium)
        .toPandas()
        .merge(pd.read_parquet(table_path(medium, "documents")))
    )
    assert result["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result["doc_id"]
    ]
    assert result["score"].between(0, 1).all()
    assert result[result["held_out"]].eval("lang == lang_pred").mean() >= 0.99
