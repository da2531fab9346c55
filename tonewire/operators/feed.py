"""Process news feed responses: JSON arrays of items with id, headline, datetime and source."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.functions.binding import with_pushdown_barrier
from tonewire.functions.epoch import SECOND_MS
from tonewire.functions.json_fields import INTEGER, STRING, parse_object_array
from tonewire.sources.storage import materialize

# Sort key that orders observations of an article from earliest to latest.
OBSERVATION_ORDER = ("polled_at", "poll_id", "item_pos")
ACCEPTED_OUTCOMES = ("ok", "empty")
REJECTED_OUTCOMES = ("failed", "not_array", "bad_item")

_ITEM_FIELDS = {
    "id": INTEGER,
    "headline": STRING,
    "datetime": INTEGER,
    "source": STRING,
}


def decode_polls(polls: DataFrame) -> DataFrame:
    """Parse the response body and add ``items``, ``n_items``, ``bad_items`` and ``outcome``.

    Invalid items are null in ``items``. The HTTP status is ignored because it does not indicate
    whether the body is valid.
    """
    elements = parse_object_array(F.col("body"), _ITEM_FIELDS)
    items = F.transform(elements, lambda item: F.when(_is_valid_item(item), item))
    n_items = F.coalesce(F.array_size("items"), F.lit(0)).cast("bigint")
    n_valid_items = F.coalesce(F.array_size(F.array_compact("items")), F.lit(0))
    outcome = (
        F.when(F.col("body").isNull(), "failed")
        .when(F.col("items").isNull(), "not_array")
        .when(n_items == 0, "empty")
        .when(n_valid_items < n_items, "bad_item")
        .otherwise("ok")
    )
    return polls.select("*", with_pushdown_barrier(items).alias("items")).withColumns(
        {"outcome": outcome, "n_items": n_items, "bad_items": n_items - n_valid_items}
    )


def is_accepted() -> Column:
    """Return whether a decoded poll is accepted. One invalid item rejects the whole poll."""
    return F.col("outcome").isin(*ACCEPTED_OUTCOMES)


def explode_observations(decoded_df: DataFrame) -> DataFrame:
    """Explode accepted polls into one row per item."""
    items = decoded_df.filter(is_accepted()).select(
        "session_id",
        "polled_at",
        "poll_id",
        F.posexplode("items").alias("item_pos", "item"),
    )
    return items.select("session_id", *OBSERVATION_ORDER, *_article_columns())


def explode_and_validate_items(decoded_df: DataFrame) -> DataFrame:
    """Return one row per array element, valid or not, and one per poll that has no array.

    ``reason`` is null for valid items. Other rows have ``raw_text``: the element or the whole body.
    """
    raw_texts = F.when(F.col("items").isNull(), F.array("body")).when(
        F.col("bad_items") > 0, F.from_json("body", "array<string>")
    )
    elements = F.arrays_zip(
        F.coalesce("items", F.array()).alias("item"),
        F.coalesce(raw_texts, F.array()).alias("raw_text"),
    )
    exploded_df = decoded_df.select(
        "poll_id", "outcome", F.posexplode(elements).alias("item_pos", "element")
    ).select("*", "element.*")
    is_invalid = F.col("item").isNull()
    return exploded_df.select(
        "poll_id",
        F.when(~F.col("outcome").isin("failed", "not_array"), F.col("item_pos")).alias(
            "item_pos"
        ),
        *_article_columns(),
        F.when(is_invalid, F.col("outcome")).alias("reason"),
        F.when(is_invalid, F.col("raw_text")).alias("raw_text"),
    )


def deduplicate_observations(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate observations on ``keys``, keeping the earliest."""
    other_cols = [
        name for name in observations.columns if name not in (*keys, *OBSERVATION_ORDER)
    ]
    earliest = F.min(F.struct(*OBSERVATION_ORDER, *other_cols)).alias("earliest")
    return observations.groupBy(*keys).agg(earliest).select(*keys, "earliest.*")


def get_latest_articles(observations: DataFrame) -> DataFrame:
    """Return each article's latest version, first and last seen times, and observation count."""
    polled_at = F.col("polled_at")
    initial_stats = {
        "first_seen": polled_at,
        "last_seen": polled_at,
        "sightings": F.lit(1),
    }
    return merge_article_versions(observations.withColumns(initial_stats))


def merge_article_versions(versions: DataFrame) -> DataFrame:
    """Merge :func:`get_latest_articles` rows by article, independently of arrival order."""
    version = F.struct(
        "last_seen", "poll_id", "item_pos", "headline", "timestamp_ms", "source"
    )
    merged_df = versions.groupBy("article_id").agg(
        F.max(version).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.sum("sightings").alias("sightings"),
    )
    return merged_df.select("article_id", "latest.*", "first_seen", "sightings")


def count_cross_session_duplicates(decoded_df: DataFrame) -> DataFrame:
    """Count each session's polls, articles, and articles first seen in another session."""
    polls = materialize(
        decoded_df.select(
            "session_id",
            "polled_at",
            "poll_id",
            F.when(is_accepted(), F.col("items.id")).alias("ids"),
        )
    )
    observations = polls.select(
        "*", F.posexplode("ids").alias("item_pos", "article_id")
    ).drop("ids")
    poll_counts = polls.groupBy("session_id").agg(
        F.count("*").alias("polls"),
        F.count("ids").alias("accepted_polls"),
        F.sum(F.array_size("ids")).alias("n_items"),
    )
    published_counts = observations.groupBy("session_id").agg(
        F.count_distinct("article_id").alias("published")
    )
    first_seen_counts = (
        deduplicate_observations(observations, ["article_id"])
        .groupBy("session_id")
        .agg(F.count("*").alias("originated"))
    )
    sessions = poll_counts.join(published_counts, "session_id", "left").join(
        first_seen_counts, "session_id", "left"
    )
    return (
        sessions.fillna(0)
        .withColumn("republished", F.col("published") - F.col("originated"))
        .drop("originated")
    )


def _is_valid_item(item: Column) -> Column:
    return reduce(and_, (item[name].isNotNull() for name in _ITEM_FIELDS))


def _article_columns() -> list[Column]:
    item = F.col("item")
    return [
        item["id"].alias("article_id"),
        item["headline"].alias("headline"),
        F.try_multiply(item["datetime"], F.lit(SECOND_MS)).alias("timestamp_ms"),
        item["source"].alias("source"),
    ]
