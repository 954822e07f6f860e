"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams. The out-of-place distance between a text and a language
is the sum, over the n-grams in the text's profile, of the rank differences between the two profiles.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.columns import column
from tabrisk.llm.arrays import positions_in_runs, slice_texts
from tabrisk.llm.frames import make_text_udf, sanitize_text
from tabrisk.llm.ngrams import MAX_GROUPS, count_ngrams
from tabrisk.operators.bounded import collect_at_most

UNDETERMINED = "und"
LANGUAGE_GRAMS = 1_000
TEXT_GRAMS = 300
MAX_LANGUAGES = 1_000
MIN_SCORE = 0.2
_BATCH_BYTES = 2**19
_SHORTLISTS = 64


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """N-gram rank profiles for a set of languages.

    ``ranks[i, j]`` is the rank of ``grams[j]`` in ``languages[i]``, or -1 if absent. The last column is all -1
    and serves as a sentinel for out-of-vocabulary n-grams.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    language_grams: int
    text_grams: int

    def _closeness(self, texts: pa.Array) -> np.ndarray:
        """Return the (language, text) similarity matrix, computed as 1 - distance / maximum possible distance."""
        ngram_counts = count_ngrams(texts, np.arange(len(texts)))
        order = np.argsort(
            (ngram_counts.owners << 32) - ngram_counts.counts, kind="stable"
        )
        text_ranks = positions_in_runs(ngram_counts.owners[order])
        top_indices = order[text_ranks < self.text_grams]
        text_ranks = text_ranks[text_ranks < self.text_grams]
        text_ids = ngram_counts.owners[top_indices]
        gram_indices = (
            pc.index_in(ngram_counts.grams(top_indices), pa.array(self.grams))
            .fill_null(-1)
            .to_numpy()
        )

        similarity = np.zeros((len(self.languages), len(texts)))
        for row, ranks in zip(similarity, self.ranks):
            language_ranks = ranks.take(gram_indices)
            gram_scores = (language_ranks >= 0) * (
                self.language_grams - np.abs(language_ranks - text_ranks)
            )
            row[:] = np.bincount(text_ids, gram_scores, len(texts))
        return similarity / (
            np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
            * self.language_grams
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's best-matching language and similarity score. Accepts up to ``MAX_GROUPS`` texts."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        if self.languages and len(rows_with_letters):
            similarity = self._closeness(texts.take(rows_with_letters))
            predictions[rows_with_letters] = np.array(self.languages, object)[
                similarity.argmax(axis=0)
            ]
            scores[rows_with_letters] = similarity.max(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by("lang")
        for chunk in slice_texts(sorted_batch["text"], 2 * _BATCH_BYTES, MAX_GROUPS):
            languages = sorted_batch["lang"][chunk].dictionary_encode()
            ngram_counts = count_ngrams(
                sorted_batch["text"][chunk], languages.indices.to_numpy()
            )
            labels = languages.dictionary.take(ngram_counts.owners)
            yield pa.record_batch(
                {
                    "lang": labels,
                    "gram": ngram_counts.grams(),
                    "count": ngram_counts.counts,
                }
            )


def _top_ngrams(counts: DataFrame, limit: int, *partition_keys: Column) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("lang", *partition_keys).orderBy(F.desc("count"), "gram")
    )
    return counts.withColumn("rank", rank).filter(F.col("rank") <= limit)


def fit_language_profiles(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    language_grams: int = LANGUAGE_GRAMS,
    text_grams: int = TEXT_GRAMS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Fit a profile of each language's ``language_grams`` most frequent n-grams from labelled documents.

    Rows with a null language or no words are ignored, and rows are not deduplicated. Frequency ties are
    broken lexicographically. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    if not 0 < text_grams <= language_grams:
        raise ValueError("text_grams must be between 1 and language_grams")
    labelled = documents.select(
        column(language_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    ).filter(F.col("lang").isNotNull())
    counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    # Take the top n-grams per hash bucket first, so no single task has to rank all of a language's n-grams.
    top_per_bucket = _top_ngrams(
        counts, language_grams, F.pmod(F.xxhash64("gram"), _SHORTLISTS)
    )
    ranked_grams = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    top_per_language = (
        _top_ngrams(top_per_bucket, language_grams).groupBy("lang").agg(ranked_grams)
    )
    profiles = dict(
        sorted(
            collect_at_most(
                top_per_language, max_languages, f"More than {max_languages} languages"
            )
        )
    )

    grams = np.array(
        sorted({gram for profile in profiles.values() for gram in profile}), np.int64
    )
    ranks = np.full(
        (len(profiles), len(grams) + 1), -1, np.min_scalar_type(-language_grams)
    )
    for row, profile in zip(ranks, profiles.values()):
        row[np.searchsorted(grams, profile)] = np.arange(len(profile))
    return LanguageProfiles(tuple(profiles), grams, ranks, language_grams, text_grams)


def _predict_language(profiles: LanguageProfiles, text_column: str) -> Column:
    identify_udf = make_text_udf(
        profiles.identify, "lang_pred string, score double", _BATCH_BYTES, MAX_GROUPS
    )
    return identify_udf(sanitize_text(text_column))


def identify_language(
    documents: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``documents``, overwriting any columns with those names.

    N-grams are counted over the full text. Ties are broken by language name, ascending. Null texts and texts
    without letters get ``und`` with score 0, as does every text if ``profiles`` has no languages.
    Preserves all rows and does not shuffle.
    """
    prediction = _predict_language(profiles, text_column)
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages``, which defaults to all fitted languages.

    Drops texts without letters and texts scoring below ``min_score``, such as those in an unknown script.
    Columns are unchanged.
    """
    prediction = _predict_language(profiles, text_column)
    is_target_language = prediction["lang_pred"].isin(
        list(profiles.languages if languages is None else languages)
    )
    return documents.filter(is_target_language & (prediction["score"] >= min_score))
