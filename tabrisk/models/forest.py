"""The loan default model: preprocessing followed by one MLlib random forest fitted on all training rows.

The trees are regression trees on the 0/1 label. Variance then picks the same splits as Gini impurity, and
the forest's mean is the probability of default (Malley et al. 2012). MLlib's classifier would merge leaves
that predict the same class, which degrades the probability estimates for a rare class.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.concurrency import estimate_concurrency, map_concurrently
from tabrisk.functions.columns import column
from tabrisk.functions.draws import DEFAULT_SEED
from tabrisk.functions.numeric import finite_or_null
from tabrisk.functions.text import normalize_text
from tabrisk.models.categories import CategoryEncoder
from tabrisk.models.features import FEATURES_COL, FeatureEncoder, FeatureConfig
from tabrisk.operators.balancing import (
    balanced_weights,
    lookup_by_class,
    require_both_classes,
)
from tabrisk.operators.bounded import collect_at_most
from tabrisk.operators.cleaning import filter_labelled
from tabrisk.schemas import LABEL, PURPOSE, ROW_ID
from tabrisk.session import free_cache_bytes
from tabrisk.workspace import checkpoint_dataframe

PREDICTION_THRESHOLD = 0.5

# Minimum and maximum rows per task. A fit uses at least 16 tasks where these bounds allow.
_TASK_ROWS, _WANTED_TASKS = (4_000, 100_000), 16
# Weights are rounded to multiples of this so that their sums are exact regardless of task completion order.
_WEIGHT_STEP = 2.0**-16
# MLlib's cache footprint per row: object overhead, a bin per feature, and per tree a bootstrap count and
# node IDs for three levels.
_ROW_BYTES = 160
_FEATURE_BYTES = 4
_TREE_BYTES = 16
# Below this leaf capacity, traversing the trees from the root is about as fast as using cached node IDs.
_LARGE_FOREST_LEAVES = 10_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each level of depth costs a pass over the training rows."""

    max_depth: int = 6
    num_trees: int = 100
    min_leaf_rows: int = 1
    seed: int = DEFAULT_SEED


class _ForestModel(RandomForestRegressionModel):
    # The inherited cached property is evaluated on construction, which takes a hundred JVM calls per tree.
    trees = property(RandomForestRegressionModel.trees.func)


class _ForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model: object) -> _ForestModel:
        return _ForestModel(java_model)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with a unique ``key``, their class counts, and the preprocessing fitted on them."""

    rows: DataFrame
    key: Sequence[str]
    sizes: Mapping[int, int]
    weighted: bool
    categories: Sequence[CategoryEncoder]
    encoder: FeatureEncoder
    kept_examples: DataFrame | None = None

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.sizes.values())

    @property
    def tasks(self) -> int:
        """The number of tasks in each training pass."""
        rows_per_task = min(
            max(self.size / _WANTED_TASKS, min(_TASK_ROWS)), max(_TASK_ROWS)
        )
        return math.ceil(self.size / rows_per_task)

    def encode(self, loans: DataFrame) -> DataFrame:
        """Apply the fitted preprocessing to add the feature vector to ``loans``."""
        return PipelineModel([*self.categories, self.encoder]).transform(loans)

    def kept(self) -> Self:
        """Return a copy with the encoded, repartitioned and sorted rows checkpointed for reuse across fits."""
        return replace(self, kept_examples=checkpoint_dataframe(self._laid_out()))

    def fit(self, settings: ForestSettings) -> PipelineModel:
        """Fit a forest and return it in a pipeline with the preprocessing. Every tree samples from all rows."""
        class_weights = (
            balanced_weights(self.sizes)
            if self.weighted
            else dict.fromkeys(self.sizes, 1.0)
        )
        sample_weight = lookup_by_class(
            {
                label: round(value / _WEIGHT_STEP) * _WEIGHT_STEP
                for label, value in class_weights.items()
            }
        )
        train_df = (
            self._laid_out() if self.kept_examples is None else self.kept_examples
        )
        forest = _ForestRegressor(
            featuresCol=FEATURES_COL,
            labelCol=LABEL,
            weightCol="weight",
            predictionCol="probability",
            maxDepth=settings.max_depth,
            numTrees=settings.num_trees,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=self._keeps_nodes(settings),
            seed=settings.seed,
        )
        return PipelineModel(
            [
                *self.categories,
                self.encoder,
                forest.fit(train_df.withColumn("weight", sample_weight)),
            ]
        )

    def _keeps_nodes(self, settings: ForestSettings) -> bool:
        """Return True if the forest is large and the executors have memory to cache each row's node ID per tree.

        With caching, each level takes one step per tree instead of a traversal from the root, and the trees are
        identical. Without enough memory, the node IDs would spill and take several times the disk space of the rows.
        """
        num_features = len(self.encoder.feature_names()) + sum(
            stage.width() for stage in self.categories
        )
        row_bytes = (
            _ROW_BYTES
            + _FEATURE_BYTES * num_features
            + _TREE_BYTES * settings.num_trees
        )
        is_large = settings.num_trees * 2**settings.max_depth >= _LARGE_FOREST_LEAVES
        return is_large and self.size * row_bytes <= free_cache_bytes(
            self.rows.sparkSession
        )

    def _laid_out(self) -> DataFrame:
        """Return the encoded rows, deterministically partitioned and sorted by key.

        MLlib draws its bootstrap samples by position. A fixed layout makes the forest independent of file
        layout and cluster size, and ensures that a retried task reads the same rows in the same order.
        """
        encoded_df = self.encode(self.rows).select(*self.key, FEATURES_COL, LABEL)
        return encoded_df.repartition(self.tasks, *self.key).sortWithinPartitions(
            *self.key
        )


def choose_fit_parallelism(training_sets: Sequence[TrainingSet]) -> int:
    """Return the number of forests to fit concurrently on these training sets.

    Small fits leave idle cores that other fits can use. A large fit saturates the cores, and since MLlib caches
    the rows separately for each fit, concurrent fits would only evict its rows from memory.
    """
    return estimate_concurrency(
        training_sets[0].rows.sparkSession,
        max(training_set.tasks for training_set in training_sets),
    )


def _rounded_mean(sums: Sequence[float | None], counts: Sequence[int]) -> float:
    """Return the mean rounded to six significant digits, because its trailing digits vary with row order."""
    mean = sum(filter(None, sums)) / max(sum(counts), 1)
    return float(f"{mean:.6g}") if math.isfinite(mean) else 0.0


def prepare_training(
    loans: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    *,
    weighted: bool,
    key: Sequence[str] = (ROW_ID,),
) -> TrainingSet:
    """Fit the preprocessing on the labelled ``loans``, computing purposes, class counts and means in one pass."""
    labelled_df = filter_labelled(loans)
    measure_columns = [finite_or_null(column(name)) for name in features.measures]
    purpose = F.when(F.lit(features.has_dense_purposes), normalize_text(F.col(PURPOSE)))
    stats_by_purpose = labelled_df.groupBy(purpose.alias(PURPOSE)).agg(
        F.array(*[F.count_if(F.col(LABEL) == label) for label in (0, 1)]).alias(
            "sizes"
        ),
        F.array(*map(F.sum, measure_columns)).alias("sums"),
        F.array(*map(F.count, measure_columns)).alias("counts"),
    )
    error_message = f"There are over {features.max_purposes} purposes; raise max_purposes or make purpose a Category"
    groups = collect_at_most(stats_by_purpose, features.max_purposes, error_message)
    class_counts = require_both_classes(
        {label: sum(group.sizes[label] for group in groups) for label in (0, 1)}
    )
    means = map(
        _rounded_mean,
        zip(*(group.sums for group in groups)),
        zip(*(group.counts for group in groups)),
    )
    purposes = sorted(group.purpose for group in groups if group.purpose is not None)

    category_encoders = map_concurrently(
        loans.sparkSession,
        lambda feature: CategoryEncoder.learn(labelled_df, feature),
        features.categories,
    )
    encoded_columns = [stage.output_name() for stage in category_encoders]
    feature_encoder = FeatureEncoder.of(
        dict(zip(features.measures, means)), purposes, encoded_columns
    )
    return TrainingSet(
        labelled_df, key, class_counts, weighted, category_encoders, feature_encoder
    )


def fit_forest(
    loans: DataFrame,
    settings: ForestSettings = ForestSettings(),
    *,
    weighted: bool,
    features: FeatureConfig = FeatureConfig(),
) -> PipelineModel:
    """Fit the preprocessing and a forest on the labelled ``loans``, optionally with balanced class weights."""
    return prepare_training(loans, features, weighted=weighted).fit(settings)


def input_names(model: PipelineModel) -> list[str]:
    """Return the input column names of a fitted or loaded loan default model."""
    return list(
        dict.fromkeys(
            name for stage in model.stages[:-1] for name in stage.input_names()
        )
    )


def sort_for_scoring(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """Sort similar loans together within each partition to speed up scoring with a large forest.

    Similar loans follow the same branches, which improves CPU cache locality. No shuffle is required.
    """
    *_, feature_encoder, _ = model.stages
    return (
        loans.withColumn("_likeness", feature_encoder.likeness())
        .sortWithinPartitions("_likeness")
        .drop("_likeness")
    )


def score(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """Add the ``probability`` of default and the 0/1 ``prediction``. Also supports streaming DataFrames."""
    prediction = (F.col("probability") > PREDICTION_THRESHOLD).cast("int")
    return (
        model.transform(loans).withColumn("prediction", prediction).drop(FEATURES_COL)
    )


def feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return impurity-based feature importances, summed to a single value for each ``CategoricalFeature``."""
    *category_encoders, feature_encoder, forest = model.stages
    importances = iter(forest.featureImportances.toArray().tolist())
    widths = dict.fromkeys(feature_encoder.feature_names(), 1) | {
        stage.output_name(): stage.width() for stage in category_encoders
    }
    return {name: sum(islice(importances, width)) for name, width in widths.items()}
