"""Binary classification and regression metrics, computed for any number of models at once.

Inputs have the columns ``label``, ``prediction`` and ``probability``; ``by`` lists the grouping columns
that identify a model. Rows whose label or prediction is not 0 or 1, or whose probability is not finite,
are excluded from the metrics that use those columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import explode_records, column
from tabrisk.functions.numeric import is_finite, ratio_or_zero
from tabrisk.operators.cleaning import filter_finite, filter_labelled
from tabrisk.operators.ordering import with_running_totals
from tabrisk.operators.quantiles import approximate_quantiles

# Confusion matrix cells, keyed by (label, prediction).
_CONFUSION_CELLS = {
    (1, 1): "true_positives",
    (0, 1): "false_positives",
    (1, 0): "false_negatives",
    (0, 0): "true_negatives",
}
_CLASSES = (0, 1)
_METRICS = ("precision", "recall", "f1")
_QUANTILES_PER_CLASS = 2_000


def outcome_counts(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count true and false positives and negatives, returning one row per model."""
    label = F.col("label")
    prediction = F.col("prediction")
    cells = [
        F.count_if((label == actual) & (prediction == predicted)).alias(name)
        for (actual, predicted), name in _CONFUSION_CELLS.items()
    ]
    return (
        filter_labelled(filter_labelled(scores, "label"), "prediction")
        .groupBy(*by)
        .agg(*cells)
    )


def class_metrics(label: int) -> dict[str, Column]:
    """Return the counts, precision, recall and F1 of one class as expressions over ``outcome_counts``."""
    correct = F.col(_CONFUSION_CELLS[label, label])
    support = correct + F.col(_CONFUSION_CELLS[label, 1 - label])
    predicted = correct + F.col(_CONFUSION_CELLS[1 - label, label])
    return {
        "support": support,
        "predicted": predicted,
        "correct": correct,
        "precision": ratio_or_zero(correct, predicted),
        "recall": ratio_or_zero(correct, support),
        "f1": ratio_or_zero(2 * correct, predicted + support),
    }


def confusion_cells(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix in long format: four rows per model, including zero counts."""
    cells = (
        {"label": actual, "prediction": predicted, "row_count": F.col(name)}
        for (actual, predicted), name in sorted(_CONFUSION_CELLS.items())
    )
    return outcome_counts(scores, by).select(*by, explode_records(cells))


def class_report(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    class_0, class_1 = map(class_metrics, _CLASSES)
    total = class_0["support"] + class_1["support"]
    accuracy = ratio_or_zero(class_0["correct"] + class_1["correct"], total)

    def build_entry(
        name: str, metrics: Sequence[Column], support: Column
    ) -> dict[str, object]:
        return {"entry": name, **dict(zip(_METRICS, metrics)), "support": support}

    def weighted_average(metric: str) -> Column:
        return ratio_or_zero(
            class_0[metric] * class_0["support"] + class_1[metric] * class_1["support"],
            total,
        )

    entries = [
        build_entry("0", [class_0[metric] for metric in _METRICS], class_0["support"]),
        build_entry("1", [class_1[metric] for metric in _METRICS], class_1["support"]),
        build_entry("accuracy", [accuracy] * len(_METRICS), total),
        build_entry(
            "macro avg",
            [(class_0[metric] + class_1[metric]) / 2 for metric in _METRICS],
            total,
        ),
        build_entry(
            "weighted avg", [weighted_average(metric) for metric in _METRICS], total
        ),
    ]
    return outcome_counts(scores, by).select(*by, explode_records(entries))


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return filter_labelled(scores, "label").filter(is_finite(F.col("probability")))


def _cumulative_counts_by_threshold(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per distinct probability, with running totals by descending probability."""
    label = F.col("label")
    counts = (
        _filter_valid_scores(scores)
        .groupBy(*by, "probability")
        .agg(
            F.count_if(label == 1).alias("positives"),
            F.count_if(label == 0).alias("negatives"),
        )
    )
    return with_running_totals(
        counts, by, [-F.col("probability")], ["positives", "negatives"]
    )


def threshold_points(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the full ROC and precision-recall curves, using each distinct probability as a threshold."""
    true_positives = F.col("positives_running")
    false_positives = F.col("negatives_running")
    return _cumulative_counts_by_threshold(scores, by).select(
        *by,
        F.col("probability").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        F.try_divide(true_positives, "positives_total").alias("recall"),
        F.try_divide(false_positives, "negatives_total").alias("false_positive_rate"),
    )


def curve_areas(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, exact ``roc_auc`` and exact ``pr_auc`` for each model.

    ``roc_auc`` is the fraction of concordant positive-negative pairs, counting ties as one half; it is
    null if a class is missing. ``pr_auc`` is the average precision, and is null if there are no positives.
    """
    tp = F.col("positives_running")
    fp = F.col("negatives_running")
    # Twice the concordant pair count. Decimals keep it exact; a bigint would overflow at a few billion rows.
    twice_concordant = F.col("negatives").cast("decimal(19,0)") * (
        2 * tp - F.col("positives")
    )
    # Also summed as a decimal, so the result does not depend on summation order.
    ap_term = (F.col("positives") * (tp / (tp + fp))).cast("decimal(38,20)")
    terms_df = _cumulative_counts_by_threshold(scores, by).withColumns(
        {"_wins": twice_concordant, "_mass": ap_term}
    )

    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return terms_df.groupBy(*by).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(F.sum("_wins").cast("double"), 2.0 * positives * negatives).alias(
            "roc_auc"
        ),
        F.try_divide(F.sum("_mass").cast("double"), positives).alias("pr_auc"),
    )


def _count_concordant_pairs(
    positives: Column, negatives: Column, *, ties_win: bool
) -> Column:
    """Count the pairs from two probability arrays where the positive ranks higher, using the rank sum."""

    def tag_scores(probabilities: Column, tag: int) -> Column:
        return F.transform(
            probabilities, lambda p: F.struct(p.alias("p"), F.lit(tag).alias("tag"))
        )

    sorted_scores = F.sort_array(
        F.concat(tag_scores(positives, 1 if ties_win else -1), tag_scores(negatives, 0))
    )
    ranks = F.transform(
        sorted_scores, lambda score, rank: F.when(score["tag"] != 0, rank).otherwise(0)
    )
    num_positives = F.array_size(positives)
    return (
        F.aggregate(ranks, F.lit(0.0), lambda acc, rank: acc + rank)
        - num_positives * (num_positives - 1) / 2
    )


def estimate_roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each model's exact class counts and ``roc_auc`` to within 0.0012, in one pass without sorting.

    A sketch reduces each class to evenly spaced quantiles, and the AUC is computed on these two small
    samples. Quantiles adapt to the distribution, so the error bound also holds when probabilities are
    heavily tied or concentrated in a narrow range.
    """
    label = F.col("label")
    probability = F.col("probability").cast("double")
    class_scores = {
        "positive": F.when(label == 1, probability),
        "negative": F.when(label == 0, probability),
    }
    quantile_levels = [
        (i + 0.5) / _QUANTILES_PER_CLASS for i in range(_QUANTILES_PER_CLASS)
    ]
    samples = F.col("positive.quantiles"), F.col("negative.quantiles")
    twice_concordant = _count_concordant_pairs(
        *samples, ties_win=True
    ) + _count_concordant_pairs(*samples, ties_win=False)
    return approximate_quantiles(
        _filter_valid_scores(scores), by, class_scores, quantile_levels
    ).select(
        *by,
        F.col("positive.value_count").alias("positives"),
        F.col("negative.value_count").alias("negatives"),
        (twice_concordant / (2 * _QUANTILES_PER_CLASS**2)).alias("roc_auc"),
    )


def compute_mse(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and ``mse`` for each model over the rows where both values are finite."""
    error = column(actual).cast("double") - column(predicted)
    valid_df = filter_finite(df, [actual, predicted])
    return valid_df.groupBy(*by).agg(
        F.count("*").alias("row_count"), F.avg(error * error).alias("mse")
    )
