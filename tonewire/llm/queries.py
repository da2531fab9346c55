"""Queries that run the corpus operators with production parameters on a data directory's tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.llm.decontamination import flag_contaminated
from tonewire.llm.embedding_dedup import find_near_duplicate_vectors
from tonewire.llm.jaccard_join import JaccardConfig, find_similar_groups
from tonewire.llm.line_dedup import remove_boilerplate
from tonewire.llm.mixing import mix_to_targets, with_tokens_and_topic
from tonewire.llm.pii import pseudonymize
from tonewire.llm.quality import fit_quality_model, score_quality
from tonewire.llm.suffix_dedup import remove_repeated_passages
from tonewire.llm.tables import read_corpus_table, read_documents
from tonewire.sources.storage import materialize

log = logging.getLogger(__name__)

# Favor recall: dropping a good document costs more than keeping a poor one.
MIN_QUALITY = 0.3
# Exponents applied to each value's token count to upweight underrepresented values. Source is
# listed last so that its targets are matched most closely.
MIXTURE = {"topic": 0.7, "lang": 0.7, "source": 0.5}
MIXTURE_SHARE = 0.5

SECRET_CONF_KEY = "spark.tonewire.pseudonyms.secret"
# Placeholder for trying the query on sample data. Anyone can reverse pseudonyms generated with it.
_PUBLIC_SECRET = "sample data only"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report each document's best match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    best_match = F.get("matches", 0)
    return flag_contaminated(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("bigint").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.coalesce(best_match["similarity"], F.lit(0.0)).alias("similarity"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 50-byte substrings found in an earlier document and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), 50
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by cosine similarity of at least 0.95 and keep one per group."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_similar_groups(documents, JaccardConfig(shingle_words=3, threshold=0.9))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in every document using the secret from the session config."""
    secret = spark.conf.get(SECRET_CONF_KEY, _PUBLIC_SECRET)
    if secret == _PUBLIC_SECRET:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONF_KEY
        )
    return pseudonymize(read_documents(spark, data_dir), secret).select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("bigint").alias("n_replaced"),
        "pii_kinds",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality using a model trained without the held-out labels."""
    scored = fit_and_score_quality(read_documents(spark, data_dir), data_dir)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    return remove_boilerplate(read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the tokens with flattened source, language and topic distributions."""
    enriched = with_tokens_and_topic(read_documents(spark, data_dir))
    metadata = materialize(
        enriched.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return mix_to_targets(metadata, MIXTURE, MIXTURE_SHARE)


def fit_and_score_quality(documents: DataFrame, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split of the labels in ``data_dir`` and add ``score``."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return score_quality(documents, fit_quality_model(documents, labels))


def _is_held_out() -> Column:
    """Return true for the 20% of ids whose labels are held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
