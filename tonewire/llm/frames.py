"""Shared helpers for corpus operators: salted joins for skewed keys, and document annotation."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    skewed: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame that may be heavily skewed on ``key`` to a lookup with few rows per key.

    ``skewed`` is salted by hashing its ``salt_by`` column. Each ``lookup`` row is replicated only
    to the salts that occur for its key, so rare keys avoid needless replication and no broadcast
    is needed. ``skewed`` is read twice. ``how`` is ``inner`` or ``left``.
    """
    n_salts = shuffle_partitions(skewed.sparkSession)
    salted = skewed.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(n_salts)))
    salts_by_key = salted.groupBy(key).agg(F.collect_set("salt").alias("salt"))
    replicated = lookup.join(salts_by_key, key).withColumn("salt", F.explode("salt"))
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def document_key() -> Column:
    """Return a join key that distinguishes texts even if ``doc_id`` is null or duplicated."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def annotate_documents(
    documents: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add the columns from ``build_columns`` to the documents, whatever other columns they have.

    ``annotations`` must have at most one row per :func:`document_key`, in its ``document`` column.
    ``build_columns`` receives that row as a struct, which is null for unmatched documents.
    """
    key_col, annotation_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("key", "found")
    )
    fields = [name for name in annotations.columns if name != "document"]
    packed = annotations.select(
        F.col("document").alias(key_col), F.struct(*fields).alias(annotation_col)
    )
    joined = documents.withColumn(key_col, document_key()).join(packed, key_col, "left")
    return joined.withColumns(build_columns(F.col(annotation_col))).drop(
        key_col, annotation_col
    )
