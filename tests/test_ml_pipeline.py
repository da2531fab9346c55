"""Tests for the classifier's Spark ML pipeline and for loading externally saved pipelines."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import functions as F

from tests.odd_tables import STOP_WORDS, TEXTS, generate_training_examples
from tests.rows import create_df
from tonewire.ml_pipeline import (
    build_pipeline,
    english_stop_words,
    fit_pipeline,
    from_ml_pipeline,
)
from tonewire.operators import evaluation
from tonewire.operators.scoring import score
from tonewire.operators.training import fit
from tonewire.sources.model_store import ModelStore
from tonewire.sources.tables import read_stop_words


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        *((text, "neutral") for text in TEXTS),
        *generate_training_examples(120, seed=6),
    ]
    return create_df(spark, "text string, label string", rows).coalesce(1)


@pytest.fixture(scope="module")
def pipeline(examples):
    return fit_pipeline(examples, STOP_WORDS)


def assert_scores_match_pipeline(pipeline, model, df):
    expected_df = pipeline.transform(df).select("text", "prediction", "probability")
    scored_rows = score(expected_df, model, "text").collect()
    assert len(scored_rows) == df.count()
    for row in scored_rows:
        assert row.sentiment == model.labels[int(row.prediction)]
        assert row.confidence == pytest.approx(max(row.probability))


def test_pipeline_model_matches_direct_fit(pipeline, examples):
    converted = from_ml_pipeline(pipeline)
    direct = fit(examples, STOP_WORDS).model
    assert len(pipeline.stages) == 6
    assert converted.labels == direct.labels
    np.testing.assert_allclose(converted.idf, direct.idf)
    np.testing.assert_allclose(converted.coefficients, direct.coefficients, atol=1e-3)


def test_saved_pipeline_can_be_loaded_for_scoring(pipeline, examples, folder):
    pipeline.save((folder / "model").path)
    assert_scores_match_pipeline(
        pipeline, ModelStore(folder / "model").load(), examples
    )


def test_binomial_pipeline_with_gaps_tokenizer_scores_rows_of_any_label(
    examples, folder
):
    unfitted_pipeline = build_pipeline(english_stop_words())
    tokenizer, *_, regression = unfitted_pipeline.getStages()
    tokenizer.setPattern(r"\W+").setGaps(True).setMinTokenLength(2)
    regression.setFamily("binomial")
    binary_df = examples.filter("label <> 'neutral'").withColumn("weight", F.lit(1.0))
    model_dir = folder / "model"
    unfitted_pipeline.fit(binary_df).save(model_dir.path)

    model = ModelStore(model_dir).load()
    assert_scores_match_pipeline(PipelineModel.load(model_dir.path), model, binary_df)
    assert score(examples.drop("label"), model, "text").count() == examples.count()


def test_rejects_unsupported_pipelines(pipeline):
    whitespace_tokenizer = RegexTokenizer(inputCol="text", outputCol="tokens")
    with pytest.raises(ValueError, match="does not count lower-cased words"):
        from_ml_pipeline(PipelineModel([whitespace_tokenizer, *pipeline.stages[1:]]))
    with pytest.raises(ValueError, match="exactly one LogisticRegressionModel"):
        from_ml_pipeline(PipelineModel(pipeline.stages[:-1]))


def test_metrics_match_spark_ml_evaluator(pipeline, examples):
    transformed_df = pipeline.transform(examples)
    predictions_df = evaluation.predict_with_models(
        transformed_df, {0: from_ml_pipeline(pipeline)}
    )
    metrics = evaluation.evaluate_predictions(predictions_df, []).first()
    for metric, value in (("accuracy", metrics.accuracy), ("f1", metrics.weighted_f1)):
        evaluator = MulticlassClassificationEvaluator(
            labelCol="label_index", metricName=metric
        )
        assert value == pytest.approx(evaluator.evaluate(transformed_df))


def test_english_stop_words_match_sample_tables(spark, data_dir):
    valid_tokens = {
        word for word in english_stop_words() if len(word) > 1 and word.isalpha()
    }
    assert valid_tokens == set(read_stop_words(spark, data_dir))
