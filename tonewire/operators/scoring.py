"""Model inference. Scoring is a row-wise projection, identical for batch and streaming input."""

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.functions.binding import collection_literal, let
from tonewire.functions.sentiment import prediction_to_label
from tonewire.model import SentimentModel
from tonewire.operators.features import TERM_VECTOR, vector_sum, with_term_vector
from tonewire.operators.joins import join_lookup_table

# Limits the size of the model weights serialized with each task.
MODELS_PER_PASS = 16


def score(
    df: DataFrame, model: SentimentModel, text_col: str = "headline"
) -> DataFrame:
    """Add ``sentiment`` and ``confidence`` to every row; no label column is needed.

    A text without known terms is scored from the intercepts.
    """
    vectors = with_term_vector(df, text_col, model.stop_words, model.n_buckets)
    return with_prediction(vectors, model).drop(TERM_VECTOR)


def with_prediction(
    vectors: DataFrame,
    model: SentimentModel,
    sentiment: str = "sentiment",
    confidence: str = "confidence",
) -> DataFrame:
    """Add the predicted label (the first on a tie) and its softmax probability to term vectors."""
    predictions = with_scores(vectors, model, "_scores").withColumn(
        "_verdict", verdict(F.col("_scores"), model)
    )
    output_cols = {
        sentiment: F.col("_verdict.sentiment"),
        confidence: F.col("_verdict.confidence"),
    }
    return predictions.withColumns(output_cols).drop("_scores", "_verdict")


def with_scores(
    vectors: DataFrame, model: SentimentModel, output_col: str
) -> DataFrame:
    """Add an array of raw scores for all labels, computed with a single sparse matrix product."""
    if not model.labels:
        return vectors.withColumn(output_col, F.array().cast("array<double>"))
    # The Python API has no constructor that accepts weights, so create the model in the JVM.
    lr_model = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        "sentiment",
        DenseMatrix(*model.strengths.shape, model.strengths.ravel(order="F")),
        Vectors.dense(model.intercepts),
        len(model.labels),
        True,
    )
    lr_model.setFeaturesCol(TERM_VECTOR).setRawPredictionCol(output_col)
    scored = lr_model.setProbabilityCol("").setPredictionCol("").transform(vectors)
    return scored.withColumn(output_col, F.unwrap_udt(output_col)["values"])


def verdict(scores: Column, model: SentimentModel) -> Column:
    """Return a struct of the highest-scoring ``sentiment`` and its softmax ``confidence``."""
    labels = collection_literal(model.labels, "array<string>")

    def predict(logits: Column, max_logit: Column) -> Column:
        # Subtract the max logit so the exponentials cannot overflow, regardless of text length.
        exp_sum = F.aggregate(
            logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit)
        )
        return F.struct(
            prediction_to_label(labels, F.array_position(logits, max_logit) - 1).alias(
                "sentiment"
            ),
            F.try_divide(F.lit(1.0), exp_sum).alias("confidence"),
        )

    return let(
        scores,
        lambda logits: let(
            F.array_max(logits), lambda max_logit: predict(logits, max_logit)
        ),
    )


def with_dot_product(
    vectors: DataFrame, bucket_weights: np.ndarray, output_col: str
) -> DataFrame:
    """Add the dot product of each row's term vector and ``bucket_weights``."""
    product = ElementwiseProduct(
        scalingVec=Vectors.dense(bucket_weights),
        inputCol=TERM_VECTOR,
        outputCol=output_col,
    )
    return product.transform(vectors).withColumn(output_col, vector_sum(output_col))


def decode_predictions(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Derive ``sentiment`` and ``confidence`` from the logged ``prediction`` and ``probability``.

    Also adds the ``class_labels`` of each row's model, or null if the model is not in ``models``.
    """
    joined = join_lookup_table(
        predictions, models.select("model_id", "class_labels"), "model_id"
    )
    return joined.withColumns(
        {
            "sentiment": prediction_to_label(
                F.col("class_labels"), F.col("prediction")
            ),
            "confidence": F.array_max("probability"),
        }
    )
