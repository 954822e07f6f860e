"""Classify URLs as allowed or blocked using explicit rules, falling back to logistic regression on character n-grams.

Classification runs row by row in the JVM and requires no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import column, array_literal
from tabrisk.llm.frames import sanitize_text
from tabrisk.workspace import checkpoint_dataframe

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
HASH_BUCKETS = 2**16
MAX_EXAMPLES = 100_000


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true for URLs matching this rule."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def parse_host_and_path(url: Column) -> list[Column]:
    """Extract the host and path after the first ``://``, up to any ``?`` or ``#``. Both are empty without ``://``."""
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return [
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _hash_ngrams(column_name: str, num_buckets: int) -> Column:
    """Hash a column's n-grams into buckets, after padding with spaces and replacing punctuation with a space."""
    text = F.regexp_replace(
        F.concat(F.lit(" "), F.lower(column_name), F.lit(" ")), r"[\p{Punct} ]+", " "
    )
    ngrams = [
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"))
        for length in GRAM_LENGTHS
    ]
    return F.transform(
        F.concat(*ngrams),
        lambda ngram: F.pmod(F.hash(F.lit(column_name), ngram), num_buckets),
    )


def _extract_features(num_buckets: int) -> Column:
    """Return the distinct n-gram buckets of ``host`` and ``path``.

    Callers L2-normalize these features so that long URLs carry no extra weight.
    """
    return F.array_union(
        _hash_ngrams("host", num_buckets), _hash_ngrams("path", num_buckets)
    )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per hash bucket."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, features: Column) -> Column:
        """Return the probability of ``block`` for an array of distinct buckets."""
        weights = array_literal(self.weights, "double")
        weight_sum = F.aggregate(
            features, F.lit(0.0), lambda acc, bucket: acc + F.get(weights, bucket)
        )
        return 1 / (
            1
            + F.exp(
                -self.intercept
                - weight_sum / F.sqrt(F.greatest(F.size(features), F.lit(1)))
            )
        )


def fit_url_model(
    labelled_df: DataFrame,
    url_column: str = "url",
    verdict_column: str = "verdict",
    max_examples: int = MAX_EXAMPLES,
    num_buckets: int = HASH_BUCKETS,
    reg_param: float = 1e-4,
) -> UrlModel:
    """Fit a model on a hash-based sample of at most ``max_examples`` distinct labelled URLs.

    Duplicates, rows without a host and rows with a verdict other than ``allow`` or ``block`` are
    dropped. Raises ``ValueError`` unless the sample contains both verdicts.
    """
    label = (column(verdict_column) == BLOCK).cast("double").alias("label")
    examples = labelled_df.filter(column(verdict_column).isin(ALLOW, BLOCK))
    examples = examples.select(
        *parse_host_and_path(sanitize_text(url_column)), label
    ).filter(F.col("host") != "")
    sample_df = (
        examples.distinct()
        .orderBy(F.xxhash64("host", "path", "label"))
        .limit(max_examples)
    )
    train_df = checkpoint_dataframe(
        sample_df.select(
            "label",
            _extract_features(num_buckets).cast("array<string>").alias("buckets"),
        )
    )
    if train_df.select("label").distinct().count() < 2:
        raise ValueError(f"The labelled URLs must include both {ALLOW} and {BLOCK}")

    # Only buckets present in the training data can get a weight, so limit the feature space to those.
    vocabulary = sorted(
        row[0] for row in train_df.select(F.explode("buckets")).distinct().collect()
    )
    vectorized_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "buckets", "hits"
    ).transform(train_df)
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=30, tol=1e-4
    )
    lr_model = regression.fit(
        Normalizer(inputCol="hits", outputCol="features").transform(vectorized_df)
    )
    weights = dict(zip(map(int, vocabulary), lr_model.coefficients.toArray().tolist()))
    return UrlModel(
        [weights.get(bucket, 0.0) for bucket in range(num_buckets)], lr_model.intercept
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict == ALLOW,
        ),
    )
    matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    block_from: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each URL, returning one (id, host, path, rule, verdict, block_probability) row per input row.

    The longest matching rule applies; ties go to the longer host, then to ``block``. If no rule matches,
    a URL is blocked when its probability is at least ``block_from``. A null URL, or one without ``://``, has
    an empty host and path and gets the model's base rate. URLs are not truncated. Null and duplicate ids
    pass through, and other columns are ignored.
    """
    urls = pages.select(
        column(id_column).alias("id"), *parse_host_and_path(sanitize_text(url_column))
    )
    scored_df = urls.withColumn(
        "features", _extract_features(len(model.weights))
    ).withColumns(
        {
            "fitting": _match_longest_rule(rules),
            "block_probability": model.block_probability(F.col("features")),
        }
    )
    model_verdict = F.when(F.col("block_probability") >= block_from, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("fitting")[0].alias("rule"),
        F.coalesce(F.col("fitting")[1], model_verdict).alias("verdict"),
        "block_probability",
    )
