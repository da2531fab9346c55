"""Model inspection: feature importance, feature coverage and prediction changes between models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.functions.binding import collection_literal
from tonewire.functions.murmur import term_bucket
from tonewire.functions.text import term_counts, extract_terms
from tonewire.model import SentimentModel
from tonewire.operators.features import (
    TERM_VECTOR,
    vector_sum,
    with_hashed_vector,
    with_term_bucket,
    with_term_vector,
)
from tonewire.operators.ordering import top_per_group
from tonewire.operators.scoring import with_dot_product, with_prediction
from tonewire.operators.vocabulary import count_term_occurrences

PREDICTION_CHANGES_SCHEMA = (
    "old_sentiment string, new_sentiment string, messages bigint, "
    "mean_old_confidence double, mean_new_confidence double"
)
INTERCEPT_BUCKET = -1


def build_coefficient_table(spark: SparkSession, model: SentimentModel) -> DataFrame:
    """Return ``(label, bucket_no, idf, coefficient)`` for each bucket with a positive IDF.

    Each label also has a row with bucket -1 and a null IDF, whose coefficient is the intercept.
    """
    active_buckets = np.flatnonzero(model.idf > 0)
    n_labels = len(model.labels)
    buckets = np.tile(np.append(INTERCEPT_BUCKET, active_buckets), n_labels)
    idf = np.tile(np.append(0.0, model.idf[active_buckets]), n_labels)
    columns = {
        "label": pa.array(
            np.repeat(np.array(model.labels, object), len(active_buckets) + 1),
            pa.string(),
        ),
        "bucket_no": buckets,
        "idf": pa.array(idf, mask=buckets == INTERCEPT_BUCKET),
        "coefficient": np.column_stack(
            [model.intercepts, model.coefficients[:, active_buckets]]
        ).ravel(),
    }
    return spark.createDataFrame(pa.table(columns))


def get_top_terms_by_label(
    df: DataFrame, model: SentimentModel, top_n: int
) -> DataFrame:
    """Return each label's ``top_n`` headline terms by positive strength (IDF * coefficient)."""
    terms = with_term_bucket(
        count_term_occurrences(df, "headline", model.stop_words), model.n_buckets
    )
    weighted_terms = terms.join(
        _positive_strengths(df.sparkSession, model), "bucket_no"
    )
    order_by = [F.desc("strength"), F.desc("occurrences"), "term"]
    ranked_df = top_per_group(weighted_terms, ["label"], order_by, top_n, "term_rank")
    return ranked_df.select(
        "label", "term_rank", "term", "bucket_no", "strength", "occurrences"
    )


def explain(df: DataFrame, keys: list[str], model: SentimentModel) -> DataFrame:
    """Score each headline and return the term with the largest positive contribution, if any.

    This is a projection: each headline is tokenized once and its top term is selected in the row.
    """
    terms = F.coalesce(extract_terms("headline", model.stop_words), F.array())
    vectors = with_hashed_vector(
        df.select(*keys, terms.alias("terms")), F.col("terms"), model.n_buckets
    )
    label_index = (
        F.array_position(
            collection_literal(model.labels, "array<string>"), F.col("sentiment")
        )
        - 1
    )
    scored_df = with_prediction(vectors, model).withColumn(
        "label_index", label_index.cast("int")
    )
    strengths = collection_literal(
        model.strengths.clip(0).tolist(), "array<array<double>>"
    )

    def build_sort_key(entry: Column) -> Column:
        strength = strengths[F.col("label_index")][
            term_bucket(entry["term"], model.n_buckets)
        ]
        return F.struct(
            (-entry["tf"] * strength).alias("negated"), entry["term"].alias("term")
        )

    sort_keys = F.transform(term_counts(F.col("terms")), build_sort_key)
    top_term = F.array_min(
        F.filter(sort_keys, lambda candidate: candidate["negated"] < 0)
    )
    return scored_df.withColumn("best", top_term).select(
        *keys,
        "sentiment",
        F.col("best.term").alias("top_term"),
        (-F.col("best.negated")).alias("contribution"),
    )


def compute_feature_coverage(
    df: DataFrame, key: str, model: SentimentModel
) -> DataFrame:
    """Compute the fraction of term occurrences with a positive IDF for each group.

    ``blind_rows`` counts the headlines that have no such terms.
    """
    vectors = with_term_vector(df, "headline", model.stop_words, model.n_buckets)
    known_counts = with_dot_product(vectors, (model.idf > 0).astype(float), "known")
    totals = known_counts.groupBy(key).agg(
        F.count("*").alias("n_rows"),
        F.sum(vector_sum(TERM_VECTOR).cast("bigint")).alias("occurrences"),
        F.sum(F.col("known").cast("bigint")).alias("known_occurrences"),
        F.count_if(F.col("known") == 0).alias("blind_rows"),
    )
    return totals.withColumn(
        "coverage", F.try_divide("known_occurrences", "occurrences")
    )


def count_prediction_changes(
    df: DataFrame, old_model: SentimentModel, new_model: SentimentModel
) -> DataFrame:
    """Count headlines for each pair of sentiments predicted by the old and new models."""
    scored_df = with_term_vector(
        df, "headline", old_model.stop_words, old_model.n_buckets
    )
    scored_df = with_prediction(scored_df, old_model, "old_sentiment", "old_confidence")
    if (old_model.stop_words, old_model.n_buckets) != (
        new_model.stop_words,
        new_model.n_buckets,
    ):
        scored_df = scored_df.drop(TERM_VECTOR)
        scored_df = with_term_vector(
            scored_df, "headline", new_model.stop_words, new_model.n_buckets
        )
    scored_df = with_prediction(scored_df, new_model, "new_sentiment", "new_confidence")
    return scored_df.groupBy("old_sentiment", "new_sentiment").agg(
        F.count("*").alias("messages"),
        F.avg("old_confidence").alias("mean_old_confidence"),
        F.avg("new_confidence").alias("mean_new_confidence"),
    )


def _positive_strengths(spark: SparkSession, model: SentimentModel) -> DataFrame:
    """Return ``(label, bucket_no, strength)`` rows with a positive strength.

    The result is no larger than the model, so it is broadcast.
    """
    strengths = build_coefficient_table(spark, model).select(
        "label", "bucket_no", (F.col("idf") * F.col("coefficient")).alias("strength")
    )
    return F.broadcast(strengths.filter(F.col("strength") > 0))
