"""Training experiments: holdout evaluation, class weighting comparison and cross-validation.

``keys`` are the columns that identify an example. Its split or fold depends only on these columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain, product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.concurrency import run_concurrently
from tonewire.model import SentimentModel
from tonewire.operators import evaluation
from tonewire.operators.features import TERM_VECTOR
from tonewire.operators.labelled import TRAIN, assign_fold, split_name
from tonewire.operators.scoring import with_prediction
from tonewire.operators.training import FitResult, TrainingSet, materialize_vectors
from tonewire.settings import TrainingOptions
from tonewire.sources.local_rows import create_local_dataframe
from tonewire.sources.storage import Scratch, materialize

FOLD_REPORT_SCHEMA = (
    "n_buckets bigint, l2 double, fold_no int, test_rows bigint, "
    "accuracy double, macro_f1 double, chosen boolean"
)


def train_and_test(
    examples: DataFrame,
    keys: Sequence[str],
    stop_words: Sequence[str],
    options: TrainingOptions = TrainingOptions(),
) -> tuple[SentimentModel, DataFrame]:
    """Fit on 80% of the examples; return the model and a per-label report on the other 20%.

    A label without training rows has no index, weight or F1, and its rows are not evaluated.
    """
    split_df = examples.select(
        "text", "label", (split_name(keys) == TRAIN).alias("in_train")
    )
    with Scratch(examples.sparkSession) as scratch:
        vectors = materialize_vectors(
            split_df, stop_words, options.n_buckets, scratch.store
        )
        label_counts = materialize(
            vectors.groupBy("label").agg(
                F.count("*").alias("n_rows"), F.count_if("in_train").alias("train_rows")
            )
        )
        train_counts = label_counts.filter("train_rows > 0").select(
            "label", "train_rows"
        )
        fit_result = TrainingSet(
            vectors.filter("in_train"), stop_words, options, train_counts
        ).fit(options)
        predictions = evaluation.predict_with_models(
            vectors.filter("NOT in_train"), {0: fit_result.model}
        )
        class_metrics = materialize(
            evaluation.compute_class_metrics(
                evaluation.compute_confusion_matrix(predictions, []), []
            )
        )
    return fit_result.model, _build_holdout_report(
        label_counts, fit_result, class_metrics
    )


def predict_with_holdout(
    examples: DataFrame,
    keys: Sequence[str],
    stop_words: Sequence[str],
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Fit on 80% of the examples, then score both splits.

    The text column is replaced by ``split_name``, ``sentiment`` and ``confidence``.
    """
    vectors, training_set = _split_vectors(examples, keys, stop_words, options)
    return with_prediction(vectors, training_set.fit(options).model).drop(TERM_VECTOR)


def compare_class_weighting(
    examples: DataFrame,
    keys: Sequence[str],
    stop_words: Sequence[str],
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Fit with and without class weights on one split, then score all examples with both models.

    The text column is replaced by ``split_name``, ``weighted_label`` and ``plain_label``.
    """
    vectors, training_set = _split_vectors(examples, keys, stop_words, options)
    fit_tasks = (
        partial(training_set.fit, replace(options, balance_classes=enabled))
        for enabled in (True, False)
    )
    weighted, unweighted = run_concurrently(examples.sparkSession, fit_tasks)
    scored_df = with_prediction(vectors, weighted.model, "weighted_label")
    return with_prediction(scored_df, unweighted.model, "plain_label").drop(
        TERM_VECTOR, "confidence"
    )


def cross_validate(
    examples: DataFrame,
    keys: Sequence[str],
    stop_words: Sequence[str],
    feature_sizes: Sequence[int],
    penalties: Sequence[float],
    options: TrainingOptions = TrainingOptions(),
    n_folds: int = 3,
) -> tuple[SentimentModel, DataFrame]:
    """Grid search feature sizes and L2 penalties; return the best model and a per-fold report.

    The model with the highest mean macro F1 is refit on all rows. Ties are broken in favour of the
    simpler model: fewer buckets, then the stronger penalty.
    """
    folds_df = examples.select(
        "text", "label", assign_fold(keys, n_folds).alias("fold_no")
    )
    with Scratch(examples.sparkSession) as scratch:
        vectors_by_size = {
            n: materialize_vectors(folds_df, stop_words, n, scratch.store)
            for n in feature_sizes
        }
        best_model, report = _run_grid_search(
            vectors_by_size, stop_words, penalties, options, n_folds
        )
    return best_model, create_local_dataframe(
        examples.sparkSession, report, FOLD_REPORT_SCHEMA
    )


def _run_grid_search(
    vectors_by_size: Mapping[int, DataFrame],
    stop_words: Sequence[str],
    penalties: Sequence[float],
    options: TrainingOptions,
    n_folds: int,
) -> tuple[SentimentModel, list[dict]]:
    feature_sizes = list(vectors_by_size)
    spark = vectors_by_size[feature_sizes[0]].sparkSession

    def evaluate_fold(size: int, fold_no: int) -> list[dict]:
        """Evaluate all penalties on a fold, sharing the training IDF and a single scoring pass."""
        trial_options = replace(options, n_buckets=size)
        is_holdout = F.col("fold_no") == fold_no
        training_set = TrainingSet(
            vectors_by_size[size].filter(~is_holdout), stop_words, trial_options
        )
        models = dict(
            enumerate(
                training_set.fit(replace(trial_options, l2=l2)).model
                for l2 in penalties
            )
        )
        defaults = {"test_rows": 0, "accuracy": 0.0, "macro_f1": 0.0}
        rows = [
            {"n_buckets": size, "l2": l2, "fold_no": fold_no, **defaults}
            for l2 in penalties
        ]
        predictions = evaluation.predict_with_models(
            vectors_by_size[size].filter(is_holdout), models
        )
        for metrics in evaluation.evaluate_predictions(
            predictions, ["model_id"]
        ).collect():
            rows[metrics.model_id].update(metrics.asDict(), test_rows=metrics.n_rows)
        return rows

    trials = (
        partial(evaluate_fold, *trial)
        for trial in product(feature_sizes, range(n_folds))
    )
    rows_by_params = {params: [] for params in product(feature_sizes, penalties)}
    for row in chain.from_iterable(run_concurrently(spark, trials)):
        rows_by_params[row["n_buckets"], row["l2"]].append(row)

    def ranking_key(params: tuple[int, float]) -> tuple[float, int, float]:
        size, l2 = params
        return fmean(row["macro_f1"] for row in rows_by_params[params]), -size, l2

    best_size, best_l2 = best_params = max(rows_by_params, key=ranking_key)
    best_options = replace(options, n_buckets=best_size, l2=best_l2)
    best_model = (
        TrainingSet(vectors_by_size[best_size], stop_words, best_options)
        .fit(best_options)
        .model
    )
    report = [
        {**row, "chosen": params == best_params}
        for params, rows in rows_by_params.items()
        for row in rows
    ]
    return best_model, report


def _build_holdout_report(
    label_counts: DataFrame, fit_result: FitResult, class_metrics: DataFrame
) -> DataFrame:
    """Combine each label's row counts, index, class weight and metrics with the overall metrics."""
    weight_rows = [
        {"label": label, "label_index": index, "weight": weight}
        for index, (label, weight) in enumerate(fit_result.class_weights.items())
    ]
    class_weights = create_local_dataframe(
        label_counts.sparkSession,
        weight_rows,
        "label string, label_index int, weight double",
    )
    overall_metrics = (
        evaluation.compute_overall_metrics(class_metrics, [])
        .drop("n_rows")
        .first()
        .asDict()
    )
    report = label_counts.join(class_weights, "label", "left").join(
        class_metrics, "label", "left"
    )
    return report.select(
        *label_counts.columns,
        "label_index",
        "weight",
        *(F.zeroifnull(name).alias(name) for name in ("predicted", "correct")),
        F.when(F.isnotnull("weight"), F.zeroifnull("f1")).alias("f1"),
        *(F.lit(value).alias(name) for name, value in overall_metrics.items()),
    ).orderBy("label")


def _split_vectors(
    examples: DataFrame,
    keys: Sequence[str],
    stop_words: Sequence[str],
    options: TrainingOptions,
) -> tuple[DataFrame, TrainingSet]:
    split_df = examples.withColumn("split_name", split_name(keys))
    vectors = materialize_vectors(split_df, stop_words, options.n_buckets)
    return vectors, TrainingSet(
        vectors.filter(F.col("split_name") == TRAIN), stop_words, options
    )
