"""The classifier as a Spark ML pipeline, for compatibility with Spark ML tools and saved models."""

from collections.abc import Sequence
from typing import TypeVar

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import (
    HashingTF,
    IDFModel,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.functions.text import TOKEN_PATTERN
from tonewire.model import SentimentModel
from tonewire.operators.features import TERM_VECTOR
from tonewire.operators.labelled import profile_classes, with_class_weights
from tonewire.operators.training import idf_stage, regression_stage
from tonewire.settings import TrainingOptions
from tonewire.sources.storage import Scratch

Stage = TypeVar("Stage")

# RegexTokenizer settings equivalent to our tokenization, as (pattern, gaps, minTokenLength).
_TOKENIZER_SETTINGS = {(TOKEN_PATTERN, False, 1), (r"\w+", False, 2), (r"\W+", True, 2)}


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def build_pipeline(
    stop_words: Sequence[str], options: TrainingOptions = TrainingOptions()
) -> Pipeline:
    """Build the unfitted pipeline for rows with a non-null ``text``, a ``label`` and a ``weight``.

    It learns the same model as ``training.fit``, which is faster because it tokenizes only once.
    """
    return Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False
            ),
            StopWordsRemover(
                inputCol="tokens", outputCol="terms", stopWords=list(stop_words)
            ),
            HashingTF(
                inputCol="terms", outputCol=TERM_VECTOR, numFeatures=options.n_buckets
            ),
            idf_stage(options),
            StringIndexer(
                inputCol="label", outputCol="label_index", handleInvalid="skip"
            ),
            regression_stage(options),
        ]
    )


def fit_pipeline(
    examples: DataFrame,
    stop_words: Sequence[str],
    options: TrainingOptions = TrainingOptions(),
) -> PipelineModel:
    """Fit :func:`build_pipeline` on all ``examples``, which need ``text`` and ``label`` columns."""
    with Scratch(examples.sparkSession) as scratch:
        materialized = scratch.store(examples.select("text", "label"))
        if options.balance_classes:
            weighted = with_class_weights(
                materialized, profile_classes(materialized)
            ).drop("label_index")
        else:
            weighted = materialized.withColumn("weight", F.lit(1.0))
        return build_pipeline(stop_words, options).fit(weighted)


def from_ml_pipeline(pipeline: PipelineModel) -> SentimentModel:
    """Convert a fitted Spark ML text classifier to a model that scores without a label column."""
    tokenizer = _find_stage(pipeline, RegexTokenizer)
    tokenizer_settings = (
        tokenizer.getPattern(),
        tokenizer.getGaps(),
        tokenizer.getMinTokenLength(),
    )
    if (
        tokenizer_settings not in _TOKENIZER_SETTINGS
        or not tokenizer.getToLowercase()
        or _find_stage(pipeline, HashingTF).getBinary()
    ):
        raise ValueError(
            "the pipeline does not count lower-cased words of two or more characters"
        )

    lr_model = _find_stage(pipeline, LogisticRegressionModel)
    coefficients = lr_model.coefficientMatrix.toArray()
    intercepts = lr_model.interceptVector.toArray()
    if len(intercepts) == 1:
        # A binomial model stores the log odds of the second label relative to the first.
        coefficients = np.vstack([np.zeros_like(coefficients), coefficients])
        intercepts = np.append(0.0, intercepts)

    remover = _find_stage(pipeline, StopWordsRemover)
    stop_words = remover.getStopWords()
    return SentimentModel(
        labels=tuple(_find_stage(pipeline, StringIndexerModel).labels),
        intercepts=intercepts,
        idf=_find_stage(pipeline, IDFModel).idf.toArray(),
        coefficients=coefficients,
        stop_words=tuple(
            stop_words if remover.getCaseSensitive() else map(str.lower, stop_words)
        ),
    )


def _find_stage(pipeline: PipelineModel, stage_type: type[Stage]) -> Stage:
    matches = [stage for stage in pipeline.stages if isinstance(stage, stage_type)]
    if len(matches) != 1:
        raise ValueError(f"the pipeline must have exactly one {stage_type.__name__}")
    return matches[0]
