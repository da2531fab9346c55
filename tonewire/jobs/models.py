"""Jobs for training, tuning, evaluating and promoting models."""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.functions.sentiment import SENTIMENTS
from tonewire.model import SentimentModel
from tonewire.operators import evaluation
from tonewire.operators.experiments import cross_validate, train_and_test
from tonewire.operators.features import with_term_vector
from tonewire.operators.scoring import MODELS_PER_PASS, score
from tonewire.operators.training import fit
from tonewire.settings import TrainingOptions
from tonewire.sources.local_rows import create_local_dataframe
from tonewire.sources.model_catalog import ModelCatalog
from tonewire.sources.model_store import ModelStore

log = logging.getLogger(__name__)

PROMOTION_REPORT_SCHEMA = "model_role string, n_rows bigint, accuracy double, macro_f1 double, serving boolean"
CATALOG_REPORT_SCHEMA = "model_id bigint, n_rows bigint, accuracy double, weighted_f1 double, macro_f1 double"

BUCKET_COUNT_GRID = (1_000, 10_000)
PENALTY_GRID = (0.001, 0.01, 0.1)


def train(
    examples: DataFrame,
    split_keys: Sequence[str],
    stop_words: Sequence[str],
    store: ModelStore,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train on an 80/20 split by ``split_keys``, save the model and return the test metrics."""
    model, report = train_and_test(examples, split_keys, stop_words, options)
    _save_if_trained(model, store)
    return report


def tune(
    examples: DataFrame,
    split_keys: Sequence[str],
    stop_words: Sequence[str],
    store: ModelStore,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Cross-validate bucket counts and penalties, save the best model and return fold metrics."""
    model, report = cross_validate(
        examples, split_keys, stop_words, BUCKET_COUNT_GRID, PENALTY_GRID, options
    )
    _save_if_trained(model, store)
    return report


def retrain(
    examples: DataFrame,
    test_examples: DataFrame,
    store: ModelStore,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Fit a candidate on all examples and promote it only if its macro F1 beats the incumbent's.

    Both models are evaluated on the ``test_examples`` labelled with one of the three sentiments.
    """
    incumbent = store.load()
    candidate = fit(examples, incumbent.stop_words, options).model
    metrics = {
        "candidate": _evaluate_on_sentiment_labels(test_examples, candidate),
        "incumbent": _evaluate_on_sentiment_labels(test_examples, incumbent),
    }
    should_promote = metrics["candidate"]["macro_f1"] > metrics["incumbent"]["macro_f1"]
    if should_promote:
        store.save(candidate)
    serving_role = "candidate" if should_promote else "incumbent"
    report = [
        {"model_role": role, **metrics[role], "serving": role == serving_role}
        for role in metrics
    ]
    return create_local_dataframe(
        examples.sparkSession, report, PROMOTION_REPORT_SCHEMA
    )


def evaluate_catalog(catalog: ModelCatalog, examples: DataFrame) -> DataFrame:
    """Evaluate each catalog model that has weights on the examples matching its class labels."""
    vectors = with_term_vector(examples, "text", catalog.stop_words)
    report = []
    for entries in batched(catalog.with_weights(), MODELS_PER_PASS):
        models = {entry.model_id: catalog.load(entry) for entry in entries}
        predictions = evaluation.predict_with_models(vectors, models)
        report += evaluation.evaluate_predictions(predictions, ["model_id"]).collect()
    return create_local_dataframe(
        examples.sparkSession, [row.asDict() for row in report], CATALOG_REPORT_SCHEMA
    )


def _save_if_trained(model: SentimentModel, store: ModelStore) -> None:
    if model.labels:
        store.save(model)
    else:
        log.warning("there were no rows to train on, so no model was saved")


def _evaluate_on_sentiment_labels(examples: DataFrame, model: SentimentModel) -> dict:
    predictions = score(
        examples.filter(F.col("label").isin(*SENTIMENTS)), model, "text"
    ).select(
        F.lit(list(SENTIMENTS)).alias("class_labels"),
        F.col("label").alias("true_label"),
        F.col("sentiment").alias("predicted_label"),
    )
    return evaluation.evaluate_predictions(predictions, []).first().asDict()
