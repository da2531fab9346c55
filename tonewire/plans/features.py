"""Queries for inspecting the classifier's tokenization and text features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.functions.text import extract_terms, tokenize
from tonewire.operators import features, vocabulary
from tonewire.plans.inputs import examples, read_logged_news, read_sentences
from tonewire.sources.tables import read_stop_words, read_text_table

TERMS_PER_DOCUMENT = 5
FEATURE_SIZES = (1_000, 10_000, 100_000, 1_000_000)


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence's tokens and terms (tokens with stop words removed)."""
    return read_sentences(spark, data_dir).select(
        "sentence_id",
        tokenize("text").alias("tokens"),
        extract_terms("text", read_stop_words(spark, data_dir)).alias("terms"),
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sentence's terms by feature bucket."""
    sentences = read_sentences(spark, data_dir).drop("label")
    return features.count_terms_by_bucket(
        sentences, "text", read_stop_words(spark, data_dir)
    )


def fit_bucket_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature bucket's document frequency and IDF from the labelled sentences."""
    return features.compute_bucket_idf(
        examples(spark, data_dir), "text", read_stop_words(spark, data_dir)
    )


def tfidf_news_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features for the logged headlines, using IDF from the labelled sentences."""
    stop_words = read_stop_words(spark, data_dir)
    idf = features.compute_bucket_idf(examples(spark, data_dir), "text", stop_words)
    headlines = read_logged_news(spark, data_dir).select(
        "partition_id", "msg_offset", "headline"
    )
    return features.compute_tfidf_features(headlines, "headline", stop_words, idf)


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unhashed vocabulary of the labelled sentences, with frequencies and IDF."""
    stop_words = read_stop_words(spark, data_dir)
    return vocabulary.build_vocabulary(examples(spark, data_dir), "text", stop_words)


def top_document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by TF-IDF for each full-length document."""
    documents = read_text_table(spark, data_dir, "documents").filter(
        F.col("text").isNotNull()
    )
    stop_words = read_stop_words(spark, data_dir)
    return vocabulary.get_top_tfidf_terms(
        documents, "doc_id", "text", stop_words, TERMS_PER_DOCUMENT
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count term hash collisions for each size in ``FEATURE_SIZES``."""
    stop_words = read_stop_words(spark, data_dir)
    occurrences = vocabulary.count_term_occurrences(
        examples(spark, data_dir), "text", stop_words
    )
    return vocabulary.count_bucket_collisions(occurrences, FEATURE_SIZES)
