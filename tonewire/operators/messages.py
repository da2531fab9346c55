"""Encode, decode and validate news messages.

The payload is UTF-8 JSON: ``{"headline": string, "timestamp": epoch ms, "source": string}``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.functions.binding import with_pushdown_barrier
from tonewire.functions.json_fields import (
    ANY_AS_TEXT,
    INTEGER,
    decode_json_bytes,
    parse_leading_object,
)
from tonewire.schemas import MAX_SOURCE_LENGTH, UNKNOWN

# Spark ML pipelines with a label indexer reject input that has no label column.
PLACEHOLDER_LABEL = "neutral"

_FIELDS = {"headline": ANY_AS_TEXT, "timestamp": INTEGER, "source": ANY_AS_TEXT}


def encode_news(news: DataFrame) -> DataFrame:
    """Replace ``headline``, ``timestamp_ms`` and ``source`` with a serialized JSON ``value``."""
    record = F.struct("headline", F.col("timestamp_ms").alias("timestamp"), "source")
    payload = F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")
    return news.withColumn("value", payload).drop("headline", "timestamp_ms", "source")


def decode_news(messages: DataFrame) -> DataFrame:
    """Add ``headline``, ``ingested_at`` and ``source`` as sent, plus a rejection ``reason``.

    ``reason`` is null for a valid message, otherwise the first of ``not_object``, ``no_headline``,
    ``bad_timestamp`` and ``long_source`` that applies. Malformed JSON yields null for every field,
    including those before the syntax error. A well-typed message is parsed only once.
    """
    parsed = parse_leading_object(decode_json_bytes(F.col("value")), _FIELDS)
    record = F.col("_record")
    decoded = messages.select(
        "*", with_pushdown_barrier(parsed).alias("_record")
    ).select(
        "*",
        "_record.headline",
        record["timestamp"].alias("ingested_at"),
        "_record.source",
    )
    reason = (
        F.when(record.isNull(), "not_object")
        .when(~_has_headline(), "no_headline")
        .when(F.col("ingested_at").isNull(), "bad_timestamp")
        .when(F.length("source") > MAX_SOURCE_LENGTH, "long_source")
    )
    return decoded.withColumn("reason", reason).drop("_record")


def is_valid() -> Column:
    """Return a predicate for decoded messages that can be written to the result table."""
    return F.col("reason").isNull()


def with_default_source(df: DataFrame) -> DataFrame:
    """Fill a null ``source`` with ``unknown``, since the result table does not allow nulls."""
    return df.withColumn("source", F.coalesce("source", F.lit(UNKNOWN)))


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Keep valid decoded messages, defaulting a missing source to ``unknown``."""
    return with_default_source(decoded.filter(is_valid())).drop("value", "reason")


def valid_news(messages: DataFrame) -> DataFrame:
    """Decode ``messages`` and keep the valid ones."""
    return filter_valid(decode_news(messages))


def with_rejected_payload(decoded: DataFrame) -> DataFrame:
    """Prepare all decoded messages for storage, retaining the raw payload only for invalid ones."""
    return with_default_source(decoded).withColumn(
        "value", F.when(~is_valid(), F.col("value"))
    )


def decode_published_news(messages: DataFrame) -> DataFrame:
    """Decode :func:`encode_news` output, keeping every message and its ``value`` as a string."""
    decoded = decode_news(messages).withColumnRenamed("ingested_at", "timestamp_ms")
    return decoded.withColumn("value", F.col("value").cast("string")).drop("reason")


def prepare_classifier_input(messages: DataFrame) -> DataFrame:
    """Return each headline as ``text`` with a placeholder label, even if other fields are invalid."""
    with_headline = decode_news(messages).filter(_has_headline())
    return (
        with_headline.withColumnRenamed("headline", "text")
        .withColumn("label", F.lit(PLACEHOLDER_LABEL))
        .drop("value", "reason")
    )


def _has_headline() -> Column:
    return F.col("headline").isNotNull() & (F.col("headline") != "")
