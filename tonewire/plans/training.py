"""Queries that fit models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.functions.sentiment import SENTIMENTS
from tonewire.jobs import models
from tonewire.ml_pipeline import fit_pipeline
from tonewire.operators import experiments
from tonewire.operators.inspection import build_coefficient_table
from tonewire.operators.labelled import CSV_KEY
from tonewire.operators.scoring import score
from tonewire.operators.training import fit
from tonewire.plans.inputs import (
    SENTENCE_KEY,
    examples,
    read_logged_news,
    load_latest_model,
    read_sentences,
)
from tonewire.plans.training_data import read_training_csv
from tonewire.schemas import RESULT_COLUMNS
from tonewire.sources.local_rows import create_local_dataframe
from tonewire.sources.model_store import ModelStore
from tonewire.sources.storage import create_scratch_folder
from tonewire.sources.tables import read_stop_words


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the CSV files, save the model, and report its holdout metrics per label."""
    return models.train(
        read_training_csv(spark, data_dir),
        CSV_KEY,
        read_stop_words(spark, data_dir),
        ModelStore(create_scratch_folder(spark, "model")),
    )


def fit_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all valid examples and return its coefficients and intercepts (bucket -1)."""
    fit_result = fit(
        examples(spark, data_dir, SENTIMENTS), read_stop_words(spark, data_dir)
    )
    return build_coefficient_table(spark, fit_result.model)


def training_loss_by_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training objective per iteration (0 is the initial value) to check convergence."""
    fit_result = fit(
        examples(spark, data_dir, SENTIMENTS), read_stop_words(spark, data_dir)
    )
    history = [
        {"iteration": i, "objective": loss}
        for i, loss in enumerate(fit_result.objectives)
    ]
    return create_local_dataframe(spark, history, "iteration int, objective double")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the valid examples and return predictions for both splits."""
    predictions_df = experiments.predict_with_holdout(
        examples(spark, data_dir, SENTIMENTS),
        SENTENCE_KEY,
        read_stop_words(spark, data_dir),
    )
    predicted_label = F.col("sentiment").alias("predicted_label")
    return predictions_df.select(
        "sentence_id", "label", "split_name", predicted_label, "confidence"
    )


def tune_by_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune feature size and regularisation by 3-fold cross-validation, and save the best model."""
    return models.tune(
        examples(spark, data_dir, SENTIMENTS),
        SENTENCE_KEY,
        read_stop_words(spark, data_dir),
        ModelStore(create_scratch_folder(spark, "model")),
    )


def class_weight_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid example using models trained with and without class weights."""
    predictions_df = experiments.compare_class_weighting(
        examples(spark, data_dir, SENTIMENTS),
        SENTENCE_KEY,
        read_stop_words(spark, data_dir),
    )
    return predictions_df.select(
        "sentence_id", "label", "split_name", "weighted_label", "plain_label"
    )


def score_without_neutral_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sentence, regardless of label, with a binary positive/negative classifier."""
    binary_examples_df = examples(spark, data_dir, ["positive", "negative"])
    model = fit(binary_examples_df, read_stop_words(spark, data_dir)).model
    return score(read_sentences(spark, data_dir), model, "text").select(
        "sentence_id",
        "label",
        F.col("sentiment").alias("predicted_label"),
        "confidence",
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the CSV files, compare against the latest model, and promote the better one."""
    store = ModelStore(create_scratch_folder(spark, "model"))
    store.save(load_latest_model(spark, data_dir))
    return models.retrain(
        read_training_csv(spark, data_dir), examples(spark, data_dir), store
    )


def score_with_ml_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Spark ML pipeline on the CSV files, save and reload it, then score the log."""
    folder = create_scratch_folder(spark, "model") / "pipeline"
    stop_words = read_stop_words(spark, data_dir)
    fit_pipeline(read_training_csv(spark, data_dir), stop_words).save(folder.path)
    scored_df = score(read_logged_news(spark, data_dir), ModelStore(folder).load())
    return scored_df.select("partition_id", "msg_offset", *RESULT_COLUMNS)
