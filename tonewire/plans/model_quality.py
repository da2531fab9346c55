"""Queries that evaluate and explain the saved models."""

from pyspark.sql import DataFrame, SparkSession

from tonewire.jobs.models import evaluate_catalog
from tonewire.operators import evaluation, inspection
from tonewire.plans.inputs import examples, read_logged_news, load_latest_model
from tonewire.sources.local_rows import create_local_dataframe
from tonewire.sources.tables import read_model_catalog, read_table, read_text_table

TERMS_PER_LABEL = 20

_BY_MODEL = ("model_id",)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by model, true label and predicted label."""
    return evaluation.compute_confusion_matrix(
        _read_labelled_predictions(spark, data_dir), _BY_MODEL
    ).drop("class_labels")


def per_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 from each model's logged predictions."""
    confusion_df = evaluation.compute_confusion_matrix(
        _read_labelled_predictions(spark, data_dir), _BY_MODEL
    )
    return evaluation.compute_class_metrics(confusion_df, _BY_MODEL)


def model_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted F1 and macro F1 from each model's logged predictions."""
    return evaluation.evaluate_predictions(
        _read_labelled_predictions(spark, data_dir), _BY_MODEL
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy in ten confidence bins and its coverage at each threshold."""
    return evaluation.compute_calibration(
        _read_labelled_predictions(spark, data_dir), _BY_MODEL
    )


def one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each model and label."""
    return evaluation.compute_roc_auc(
        _read_labelled_predictions(spark, data_dir), _BY_MODEL
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every model that still has weights against the labelled sentences."""
    return evaluate_catalog(
        read_model_catalog(spark, data_dir), examples(spark, data_dir)
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prediction changes between the two latest models on the logged headlines."""
    catalog = read_model_catalog(spark, data_dir)
    entries = catalog.newest(2)
    if len(entries) < 2:
        return create_local_dataframe(spark, [], inspection.PREDICTION_CHANGES_SCHEMA)
    new_model, old_model = map(catalog.load, entries)
    return inspection.count_prediction_changes(
        read_logged_news(spark, data_dir), old_model, new_model
    )


def model_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's 20 most predictive terms per label from the stored headlines."""
    results_df = read_text_table(spark, data_dir, "sentiment_results")
    return inspection.get_top_terms_by_label(
        results_df, load_latest_model(spark, data_dir), TERMS_PER_LABEL
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged headline's predicted sentiment and top contributing term."""
    return inspection.explain(
        read_logged_news(spark, data_dir),
        ["partition_id", "msg_offset"],
        load_latest_model(spark, data_dir),
    )


def model_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's feature coverage of each publisher's headlines."""
    results_df = read_text_table(spark, data_dir, "sentiment_results")
    return inspection.compute_feature_coverage(
        results_df, "source", load_latest_model(spark, data_dir)
    )


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_labelled_predictions(
        read_table(spark, data_dir, "scored_rows"),
        read_table(spark, data_dir, "saved_models"),
    )
