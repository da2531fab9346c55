"""Vocabulary statistics for the raw terms underlying the hashed features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.functions.text import term_counts, extract_terms
from tonewire.operators.features import (
    inverse_document_frequency,
    row_count,
    with_term_bucket,
)
from tonewire.operators.ordering import top_per_group
from tonewire.settings import DEFAULT_MIN_DOC_FREQ
from tonewire.sources.storage import materialize

# Round TF-IDF to this many decimals for ranking so floating-point error cannot break ties.
_RANKING_DECIMALS = 9
# Together these cap the broadcast term text at 22 MB, regardless of the corpus.
_MAX_COMMON_TERMS = 500_000
_DIGEST_LENGTH = 44


def count_term_occurrences(
    df: DataFrame, text_col: str, stop_words: Sequence[str]
) -> DataFrame:
    """Return ``(term, occurrences)`` aggregated over all rows."""
    exploded = df.select(F.explode(extract_terms(text_col, stop_words)).alias("term"))
    return exploded.groupBy("term").agg(F.count("*").alias("occurrences"))


def build_vocabulary(
    documents: DataFrame, text_col: str, stop_words: Sequence[str]
) -> DataFrame:
    """Return ``(term, occurrences, doc_freq, idf)``. Only partial aggregates are shuffled."""
    doc_terms = documents.select(
        F.inline(term_counts(extract_terms(text_col, stop_words)))
    )
    return _term_statistics(doc_terms, row_count(documents))


def get_top_tfidf_terms(
    documents: DataFrame, key: str, text_col: str, stop_words: Sequence[str], limit: int
) -> DataFrame:
    """Return the ``limit`` terms with the highest positive TF-IDF in each document."""
    doc_term_counts = materialize(
        documents.select(
            key, term_counts(extract_terms(text_col, stop_words)).alias("counts")
        )
    )
    doc_terms = doc_term_counts.select(key, F.inline("counts"))
    term_stats = _term_statistics(doc_terms, row_count(doc_term_counts))
    vocab = materialize(term_stats.filter(F.col("doc_freq") >= DEFAULT_MIN_DOC_FREQ))
    tfidf = F.col("tf") * F.col("idf")
    order_by = [F.rint(tfidf * 10**_RANKING_DECIMALS).desc(), "term"]
    weighted = join_idf(doc_terms, vocab).filter(F.col("idf") > 0)
    ranked = top_per_group(weighted, [key], order_by, limit, "term_rank")
    return ranked.select(key, "term_rank", "term", "tf", tfidf.alias("tfidf"))


def join_idf(
    doc_terms: DataFrame, vocab: DataFrame, max_common: int = _MAX_COMMON_TERMS
) -> DataFrame:
    """Add ``idf`` via an inner join on ``term`` with :func:`build_vocabulary` output of any size.

    A term is common if it exceeds ``1 / max_common`` of the total document frequency, so there are
    fewer than ``max_common`` such terms. They cover most rows and use a broadcast join, with long
    terms keyed by digest. Only the remaining rows are shuffled, and their terms are too rare to
    cause skew.
    """
    digest = F.base64(F.unhex(F.sha2("term", 256)))
    join_key = F.when(F.length("term") < _DIGEST_LENGTH, F.col("term")).otherwise(
        digest
    )
    is_common = (
        F.col("doc_freq") > vocab.select(F.sum("doc_freq")).scalar() / max_common
    )
    common_idf = F.broadcast(
        vocab.filter(is_common).select(join_key.alias("_short"), "idf")
    )
    rare_idf = vocab.filter(~is_common).select("term", "idf")
    keyed = doc_terms.withColumn("_short", join_key)
    unmatched = keyed.join(common_idf, "_short", "left_anti")
    return (
        keyed.join(common_idf, "_short")
        .unionByName(unmatched.join(rare_idf, "term"))
        .drop("_short")
    )


def get_top_terms_by_doc_freq(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    stop_words: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the ``limit`` terms with the highest document frequency in each group."""
    doc_terms = df.select(
        *keys,
        F.explode(F.array_distinct(extract_terms(text_col, stop_words))).alias("term"),
    )
    doc_freqs = doc_terms.groupBy(*keys, "term").agg(F.count("*").alias("n_rows"))
    ranked = top_per_group(
        doc_freqs, keys, [F.desc("n_rows"), "term"], limit, "term_rank"
    )
    return ranked.select(*keys, "term_rank", "term", "n_rows")


def find_frequent_terms(
    df: DataFrame, text_col: str, stop_words: Sequence[str], min_share: float
) -> DataFrame:
    """Return ``(term, occurrences)`` for terms with at least ``min_share`` of all occurrences."""
    counts = materialize(count_term_occurrences(df, text_col, stop_words))
    total = counts.select(F.sum("occurrences")).scalar()
    return counts.filter(F.col("occurrences") / total >= min_share)


def count_bucket_collisions(
    occurrences: DataFrame, feature_sizes: Sequence[int]
) -> DataFrame:
    """Count hash collisions in :func:`count_term_occurrences` output for each number of buckets."""
    hashed = occurrences
    for size in feature_sizes:
        hashed = with_term_bucket(hashed, size, f"bucket_{size}")
    bucket_assignments = F.array(
        *(
            F.struct(
                F.lit(size).alias("n_buckets"),
                F.col(f"bucket_{size}").alias("bucket_no"),
            )
            for size in feature_sizes
        )
    )
    bucket_stats = (
        hashed.select("occurrences", F.inline(bucket_assignments))
        .groupBy("n_buckets", "bucket_no")
        .agg(F.count("*").alias("n_terms"), F.sum("occurrences").alias("occurrences"))
    )
    has_collision = F.col("n_terms") > 1
    report = bucket_stats.groupBy("n_buckets").agg(
        F.sum("n_terms").alias("n_terms"),
        F.count("*").alias("used_buckets"),
        F.count_if(has_collision).alias("shared_buckets"),
        F.sum(F.when(has_collision, F.col("n_terms"))).alias("colliding_terms"),
        F.sum(F.when(has_collision, F.col("occurrences"))).alias(
            "colliding_occurrences"
        ),
    )
    all_sizes = occurrences.sparkSession.tvf.explode(
        F.lit(list(feature_sizes)).cast("array<bigint>")
    )
    return all_sizes.toDF("n_buckets").join(report, "n_buckets", "left").fillna(0)


def _term_statistics(doc_terms: DataFrame, n_documents: Column) -> DataFrame:
    totals = doc_terms.groupBy("term").agg(
        F.sum("tf").alias("occurrences"), F.count("*").alias("doc_freq")
    )
    return totals.withColumn(
        "idf", inverse_document_frequency(F.col("doc_freq"), n_documents)
    )
