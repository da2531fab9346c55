"""Tests that models trained on the sample tables meet the accuracy and macro F1 thresholds."""

from statistics import fmean

import pytest

from tests import brute_force
from tests.comparison import collect_sorted_rows
from tonewire.functions.sentiment import SENTIMENTS
from tonewire.plans import training

ACCURACY = 0.75
MACRO_F1 = 0.67


def test_model_trained_on_csv_meets_thresholds(spark, data_dir):
    report = training.train_sentiment_model(spark, data_dir).first()
    assert report.accuracy >= ACCURACY and report.macro_f1 >= MACRO_F1


def test_class_weights_favour_minority_class(spark, data_dir):
    rows = training.class_weight_effect(spark, data_dir).collect()
    negative_counts = []
    for column in ("weighted_label", "plain_label"):
        pairs = [(row.label, row[column]) for row in rows if row.split_name == "test"]
        assert brute_force.accuracy(pairs) >= ACCURACY
        assert fmean(brute_force.f1_scores(pairs, SENTIMENTS).values()) >= MACRO_F1
        negative_counts.append(sum(row[column] == "negative" for row in rows))
    assert negative_counts[0] > negative_counts[1]


def test_tuned_hyperparameters_meet_f1_threshold(spark, data_dir):
    rows = training.tune_by_cross_validation(spark, data_dir).collect()
    selected_f1_scores = [row.macro_f1 for row in rows if row.chosen]
    assert (len(rows), len(selected_f1_scores)) == (18, 3)
    assert fmean(selected_f1_scores) >= MACRO_F1


def test_binary_classifier_fits_training_data(spark, data_dir):
    scored_df = training.score_without_neutral_class(spark, data_dir)
    train_df = scored_df.filter("label IN ('positive', 'negative')")
    assert (
        brute_force.accuracy(collect_sorted_rows(train_df, "label", "predicted_label"))
        >= 0.78
    )
