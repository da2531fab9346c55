"""Classification metrics.

The input has a ``true_label``, a ``predicted_label`` and the ``class_labels`` of the model that
scored the row. ``keys`` are the columns that identify each evaluated model. Accuracy and all F1
variants are derived from one confusion matrix, so the predictions are scanned once.
"""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewire.model import SentimentModel
from tonewire.operators.scoring import decode_predictions, with_prediction

CONFIDENCE_BANDS = 10

# For the AUC, scores are binned by their logarithm in steps of 2**-31, and those bins in groups of
# 2**21. A bin holds at most 2**22 distinct doubles, and [0, 1] spans fewer than 2**20 groups.
_LOG_BINS_PER_UNIT = float(1 << 31)
_BIN_GROUP_BITS = 21


def filter_labelled_predictions(scored_df: DataFrame, models: DataFrame) -> DataFrame:
    """Return the logged predictions whose true label is one of their model's class labels."""
    decoded_df = decode_predictions(scored_df, models).withColumnRenamed(
        "sentiment", "predicted_label"
    )
    return decoded_df.filter(_has_known_label())


def predict_with_models(
    vectors: DataFrame, models: Mapping[int, SentimentModel]
) -> DataFrame:
    """Score labelled term vectors with several models in one pass.

    Returns one row per example and ``model_id``, excluding labels unknown to that model.
    """
    prediction_structs = []
    for index, (model_id, model) in enumerate(models.items()):
        vectors = with_prediction(vectors, model, sentiment=f"_verdict_{index}")
        prediction_structs.append(
            F.struct(
                F.lit(model_id).cast("bigint").alias("model_id"),
                F.lit(list(model.labels)).cast("array<string>").alias("class_labels"),
                F.col(f"_verdict_{index}").alias("predicted_label"),
            )
        )
    scored_df = vectors.select(
        F.col("label").alias("true_label"), F.inline(F.array(*prediction_structs))
    )
    return scored_df.filter(_has_known_label())


def compute_confusion_matrix(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for each observed pair of true and predicted labels."""
    grouped = predictions.groupBy(
        *keys, "class_labels", "true_label", "predicted_label"
    )
    return grouped.agg(F.count("*").alias("n_rows"))


def compute_class_metrics(
    confusion_matrix: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute per-class precision, recall and F1 from :func:`compute_confusion_matrix`.

    Undefined metrics are reported as 0.
    """
    is_actual = F.col("true_label") == F.col("label")
    is_predicted = F.col("predicted_label") == F.col("label")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_rows")).otherwise(0))

    counts = (
        confusion_matrix.withColumn("label", F.explode("class_labels"))
        .groupBy(*keys, "label")
        .agg(
            count_where(is_actual).alias("support"),
            count_where(is_predicted).alias("predicted"),
            count_where(is_actual & is_predicted).alias("correct"),
        )
    )
    correct = F.col("correct")
    predicted = F.col("predicted")
    support = F.col("support")
    return counts.withColumns(
        {
            "class_precision": _ratio(correct, predicted),
            "class_recall": _ratio(correct, support),
            "f1": _ratio(2 * correct, predicted + support),
        }
    )


def compute_overall_metrics(class_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy, support-weighted F1 and macro F1 from :func:`compute_class_metrics`."""
    n_rows = F.zeroifnull(F.sum("support"))
    return class_metrics.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        _ratio(F.sum("correct"), n_rows).alias("accuracy"),
        _ratio(F.sum(F.col("f1") * F.col("support")), n_rows).alias("weighted_f1"),
        _ratio(F.sum("f1"), F.count("f1")).alias("macro_f1"),
    )


def evaluate_predictions(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the metrics of :func:`compute_overall_metrics` directly from predictions."""
    return compute_overall_metrics(
        compute_class_metrics(compute_confusion_matrix(predictions, keys), keys), keys
    )


def compute_calibration(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy for each ``confidence`` band of width 0.1.

    Also reports coverage and accuracy when the band's lower bound is used as a threshold.
    """
    band = F.least(
        F.floor(F.col("confidence") * CONFIDENCE_BANDS), F.lit(CONFIDENCE_BANDS - 1)
    )
    bands = (
        predictions.filter(F.col("confidence").isNotNull())
        .groupBy(*keys, band.cast("int").alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("confidence").alias("mean_confidence"),
            F.count_if(F.col("predicted_label") == F.col("true_label")).alias(
                "correct"
            ),
        )
    )
    model_window = Window.partitionBy(*keys)
    cumulative_window = model_window.orderBy(F.desc("band"))
    cumulative_count = F.sum("n_rows").over(cumulative_window)
    return bands.select(
        *keys,
        "band",
        "n_rows",
        "mean_confidence",
        (F.col("correct") / F.col("n_rows")).alias("accuracy"),
        (cumulative_count / F.sum("n_rows").over(model_window)).alias("coverage"),
        (F.sum("correct").over(cumulative_window) / cumulative_count).alias(
            "accuracy_above"
        ),
    )


def compute_roc_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each class label from ``probability``.

    Positive-negative pairs are counted without being materialized: first ties, then pairs within
    a narrow score bin, within a group of bins, and across groups. No step sorts all of a label's
    rows.
    """
    group_cols = [*keys, "label"]
    score = F.get("probability", "label_index")
    is_positive = F.col("true_label") == F.col("label")
    bins = (
        predictions.select(
            "*", F.posexplode("class_labels").alias("label_index", "label")
        )
        .groupBy(*group_cols, score.alias("bin"))
        .agg(
            F.count_if(score.isNotNull() & is_positive).alias("members"),
            F.count_if(score.isNotNull() & ~is_positive).alias("non_members"),
        )
    )
    n_positives = F.col("members").cast("double")
    bins = bins.withColumn("wins", n_positives * F.col("non_members") / 2)

    def merge_bins(df: DataFrame, *parent_cols: str) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*group_cols, *parent_cols)
            .orderBy("bin")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        cumulative_df = df.withColumn(
            "beaten", F.zeroifnull(F.sum("non_members").over(preceding_window))
        )
        return cumulative_df.groupBy(*group_cols, *parent_cols).agg(
            F.sum("members").alias("members"),
            F.sum("non_members").alias("non_members"),
            F.sum(F.col("wins") + n_positives * F.col("beaten")).alias("wins"),
        )

    log_bin = F.floor(
        F.log(F.greatest("bin", F.lit(sys.float_info.min))) * _LOG_BINS_PER_UNIT
    )
    for parent_bin in (log_bin, F.shiftright("bin", _BIN_GROUP_BITS)):
        bins = merge_bins(
            bins.withColumn("wider", parent_bin), "wider"
        ).withColumnRenamed("wider", "bin")
    auc = F.try_divide("wins", n_positives * F.col("non_members"))
    return merge_bins(bins).select(
        *group_cols, "members", "non_members", auc.alias("auc")
    )


def _has_known_label() -> Column:
    return F.array_contains("class_labels", F.col("true_label"))


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
