"""Hashed TF-IDF features.

A term's bucket is its MurmurHash3 (x86, 32 bits, seed 42) modulo the number of buckets. That is
what ``HashingTF`` computes; SQL's ``hash`` differs for most word lengths.
"""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewire.functions.binding import with_pushdown_barrier
from tonewire.functions.text import extract_terms
from tonewire.settings import DEFAULT_BUCKETS, DEFAULT_MIN_DOC_FREQ

TERM_VECTOR = "term_vector"


def inverse_document_frequency(doc_freq: Column, n_documents: Column) -> Column:
    """The smoothed idf, or 0 for what too few documents hold."""
    idf = F.log((n_documents + 1) / (doc_freq + 1))
    return F.when(doc_freq >= DEFAULT_MIN_DOC_FREQ, idf).otherwise(0.0)


def row_count(rows: DataFrame) -> Column:
    """The number of ``rows`` as a scalar subquery."""
    return rows.select(F.count("*")).scalar()


def vector_sum(vector: str) -> Column:
    """The sum of a vector's entries."""
    return F.aggregate(
        F.unwrap_udt(vector)["values"], F.lit(0.0), lambda total, x: total + x
    )


def with_term_vector(
    rows: DataFrame,
    text: str,
    stop_words: Sequence[str],
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add a sparse vector that counts the text's terms by bucket. A null text has no terms."""
    return with_hashed_vector(
        rows, F.coalesce(extract_terms(text, stop_words), F.array()), n_buckets
    )


def with_term_bucket(
    rows: DataFrame, n_buckets: int = DEFAULT_BUCKETS, name: str = "bucket_no"
) -> DataFrame:
    """Add the bucket of each row's ``term``; null if that is null."""
    alone = F.nvl2("term", F.array("term"), F.array())
    hashed = with_hashed_vector(rows, alone, n_buckets, "_vector")
    bucket = F.get(F.unwrap_udt("_vector")["indices"], 0).cast("bigint")
    return hashed.select(*rows.columns, with_pushdown_barrier(bucket).alias(name))


def count_terms_by_bucket(
    rows: DataFrame, text: str, stop_words: Sequence[str]
) -> DataFrame:
    """Replace the text by one row per ``bucket_no`` that holds ``tf`` of its terms."""
    vector = F.unwrap_udt(TERM_VECTOR)
    entries = F.arrays_zip(vector["indices"], vector["values"]).cast(
        "array<struct<bucket_no: bigint, tf: bigint>>"
    )
    others = [name for name in rows.columns if name != text]
    return with_term_vector(rows, text, stop_words).select(*others, F.inline(entries))


def compute_bucket_idf(
    documents: DataFrame, text: str, stop_words: Sequence[str]
) -> DataFrame:
    """``(bucket_no, doc_freq, idf)`` of each bucket that holds a term of ``documents``.

    Every document also counts in a null bucket, which gives their number in the same pass.
    """
    vectors = with_term_vector(documents.select(text), text, stop_words)
    buckets = F.array_append(
        F.unwrap_udt(TERM_VECTOR)["indices"], F.lit(None).cast("int")
    )
    held = vectors.select(F.explode(buckets.cast("array<bigint>")).alias("bucket_no"))
    frequencies = held.groupBy("bucket_no").agg(F.count("*").alias("doc_freq"))
    # The window holds one row per bucket, whatever the amount of data.
    n_documents = F.max("doc_freq").over(Window.partitionBy(F.col("doc_freq") > 0))
    idf = inverse_document_frequency(F.col("doc_freq"), n_documents)
    return frequencies.withColumn("idf", idf).filter(F.col("bucket_no").isNotNull())


def compute_tfidf_features(
    rows: DataFrame, text: str, stop_words: Sequence[str], idf: DataFrame
) -> DataFrame:
    """Replace the text by its positive ``(bucket_no, tfidf)`` under a :func:`bucket_idf` table."""
    # At most one row per bucket, so the broadcast does not grow with the data.
    weights = F.broadcast(idf.filter(F.col("idf") > 0).select("bucket_no", "idf"))
    weighted = count_terms_by_bucket(rows, text, stop_words).join(weights, "bucket_no")
    others = [name for name in rows.columns if name != text]
    return weighted.select(
        *others, "bucket_no", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def with_hashed_vector(
    rows: DataFrame, words: Column, n_buckets: int, name: str = TERM_VECTOR
) -> DataFrame:
    """Add a sparse vector that counts an array of ``words`` by bucket."""
    hashing = HashingTF(inputCol="_words", outputCol=name, numFeatures=n_buckets)
    return hashing.transform(rows.withColumn("_words", words)).drop("_words")
