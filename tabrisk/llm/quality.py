"""Compression-based text quality classifier.

One zstandard dictionary is trained on good texts and one on bad texts. A text's *saving* is the number of
bytes the good dictionary saves over the bad one, as a fraction of the text's size. Platt scaling, fitted on
examples held out from dictionary training, converts the saving into the probability that the text is good.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import column, array_literal
from tabrisk.llm.frames import make_text_udf, sanitize_text
from tabrisk.workspace import checkpoint_dataframe

BAD, GOOD = 0, 1
MAX_EXAMPLES = 3_000
MAX_EXAMPLE_BYTES = 16 * 2**20
DICTIONARY_BYTES = 2**19
# Bad text is repetitive, so a dictionary as large as the good one would fill up with ordinary words.
_BAD_DICTIONARY_FRACTION = 1 / 8
# Compress blocks independently; otherwise a long text would mostly reference itself instead of the dictionary.
_BLOCK_BYTES = 2_048
# Short texts give noisy estimates, so smooth toward the typical saving with a prior weight of this many bytes.
_PRIOR_BYTES = 64
_CALIBRATION_STRIDE = 3
_COMPRESSION_LEVEL = 3
_BATCH_BYTES = 4 * 2**20


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return np.array(
        [
            sum(len(compressor.compress(block)) for block in _split_blocks(text))
            for text in texts
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and calibration parameters. The untrained default scores non-empty texts 0.5."""

    bad_dictionary: bytes = b""
    good_dictionary: bytes = b""
    typical_saving: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the smoothed difference between each text's two compressed sizes, relative to its raw size."""
        saved_bytes = _compressed_sizes(texts, self.bad_dictionary) - _compressed_sizes(
            texts, self.good_dictionary
        )
        sizes = np.array([len(text) for text in texts])
        return (saved_bytes + _PRIOR_BYTES * self.typical_saving) / (
            sizes + _PRIOR_BYTES
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good, or 0 for an empty text."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        scores = _sigmoid(self.slope * self.savings(encoded) + self.intercept)
        return pa.array(np.where([bool(text) for text in encoded], scores, 0.0))


def _build_dictionary(
    texts: Sequence[bytes], other_texts: Sequence[bytes], size: int
) -> bytes:
    """Train a dictionary on ``texts``, excluding lines that also occur in ``other_texts``, such as footers."""
    excluded_lines = {line for text in other_texts for line in text.split(b"\n")}
    filtered_texts = [
        b"\n".join(line for line in text.split(b"\n") if line not in excluded_lines)
        for text in texts
    ]
    samples = [block for text in filtered_texts for block in _split_blocks(text)]
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=_COMPRESSION_LEVEL, split_point=1
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the raw text as the dictionary.
        return b"\n".join(filtered_texts)[-size:]


def _fit_platt_scaling(
    savings: Sequence[np.ndarray], class_sizes: Sequence[int]
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, weighting each class by its share of all labelled texts."""
    counts = np.array([len(class_savings) for class_savings in savings])
    targets = np.repeat([1 / (counts[BAD] + 2), 1 - 1 / (counts[GOOD] + 2)], counts)
    weights = np.repeat(np.array(class_sizes) / sum(class_sizes) / counts, counts)
    features = np.column_stack([np.concatenate(savings), np.ones(counts.sum())])

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    params = np.zeros(2)
    for _ in range(30):
        probabilities = _sigmoid(features @ params)
        gradient = features.T @ (weights * (probabilities - targets))
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities)) @ features
        )
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        params = min((params - step / 2**halvings for halvings in range(8)), key=loss)
    return float(params[0]), float(params[1])


def _fit(
    examples: Sequence[Sequence[bytes]],
    class_sizes: Sequence[int],
    dictionary_bytes: int,
) -> QualityModel:
    """Fit on the bad and good examples. A class with one example uses it for both training and calibration."""
    held_out = [texts[::_CALIBRATION_STRIDE] for texts in examples]
    bad_train, good_train = (
        [text for index, text in enumerate(texts) if index % _CALIBRATION_STRIDE]
        or texts
        for texts in examples
    )
    bad_dictionary = _build_dictionary(
        bad_train, good_train, round(dictionary_bytes * _BAD_DICTIONARY_FRACTION)
    )
    model = QualityModel(
        bad_dictionary, _build_dictionary(good_train, bad_train, dictionary_bytes)
    )
    model = replace(
        model,
        typical_saving=float(
            np.median(model.savings(held_out[np.argmax(class_sizes)]))
        ),
    )
    slope, intercept = _fit_platt_scaling(
        [model.savings(texts) for texts in held_out], class_sizes
    )
    return replace(model, slope=slope, intercept=intercept)


def _sample_hashes(
    labelled: DataFrame, label: int, max_examples: int, max_bytes: int
) -> list[int]:
    """Sample one class by taking its smallest text hashes, up to the count and byte limits."""
    eligible = labelled.filter(
        (F.col("label") == label) & (F.col("size") <= max_bytes // 2)
    )
    rows = eligible.orderBy("hash").limit(max_examples).collect()
    return [
        row.hash
        for row, total in zip(rows, accumulate(row.size for row in rows))
        if total <= max_bytes
    ]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> QualityModel:
    """Fit a quality model on the documents that ``labels`` marks as good (1) or bad (0).

    Each class is sampled by hash, up to ``max_examples`` distinct, untruncated texts totalling at most
    ``max_example_bytes``. Texts larger than half of that byte limit are skipped.
    Empty and null texts, null ids and other labels are ignored. A text with both labels counts toward
    both classes. Returns the default model if either class has no examples.
    """
    text = sanitize_text(text_column)
    texts = documents.select(
        column(id_column).alias("id"),
        text.alias("text"),
        F.xxhash64(text).alias("hash"),
    )
    sizes = texts.select("id", "hash", F.octet_length("text").alias("size")).filter(
        F.col("size") > 0
    )
    doc_labels = labels.select(
        column(id_column).alias("id"), column(label_column).alias("label")
    )
    doc_labels = doc_labels.filter(F.col("label").isin(BAD, GOOD))
    labelled = checkpoint_dataframe(
        sizes.distinct().join(doc_labels.distinct(), "id").drop("id").distinct()
    )

    sampled_hashes = [
        _sample_hashes(labelled, label, max_examples, max_example_bytes)
        for label in (BAD, GOOD)
    ]
    if not all(sampled_hashes):
        return QualityModel()
    sample_keys = documents.sparkSession.range(1).select(
        F.explode(
            array_literal(sampled_hashes[BAD] + sampled_hashes[GOOD], "long")
        ).alias("hash")
    )
    sample = (
        texts.join(F.broadcast(sample_keys), "hash", "left_semi")
        .select("hash", "text")
        .distinct()
    )
    text_by_hash = {row.hash: row.text.encode() for row in sample.collect()}
    class_sizes = dict(labelled.groupBy("label").count().collect())
    examples = [
        [text_by_hash[text_hash] for text_hash in hashes] for hashes in sampled_hashes
    ]
    return _fit(examples, [class_sizes[BAD], class_sizes[GOOD]], dictionary_bytes)


def _score(model: QualityModel, text_column: str) -> Column:
    return make_text_udf(model.scores, "double", _BATCH_BYTES)(
        sanitize_text(text_column)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    Texts are scored without truncation. A null or empty text scores 0, and identical texts get identical
    scores. All rows are preserved and no shuffle is needed.
    """
    score = _score(model, text_column)
    return documents.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    return documents.filter(_score(model, text_column) >= min_score)
