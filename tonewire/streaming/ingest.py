"""Extract, deduplicate and publish articles from polled feed responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.operators.feed import (
    REJECTED_OUTCOMES,
    OBSERVATION_ORDER,
    decode_polls,
    explode_observations,
)
from tonewire.operators.messages import encode_news
from tonewire.sources.batches import Sink
from tonewire.streaming.dedup import deduplicate_stream
from tonewire.streaming.runner import StreamJob

# Optional trace columns that a message log can store with each message from ingest_job.
INGEST_TRACE_SCHEMA = "session_id bigint, article_id bigint"
NEW_ARTICLES_SCHEMA = "article_id bigint, poll_id bigint, headline string, timestamp_ms bigint, source string"


def extract_new_articles(polls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first observation of each key, counting rejected polls as observed metrics."""
    rejection_counts = (
        F.count_if(F.col("outcome") == name).alias(name) for name in REJECTED_OUTCOMES
    )
    decoded = decode_polls(polls).observe(
        "polls", F.count("*").alias("total"), *rejection_counts
    )
    return deduplicate_stream(explode_observations(decoded), keys, OBSERVATION_ORDER)


def ingest_job(polls: DataFrame, sink: Sink) -> StreamJob:
    """Build a job that publishes each article to the message log once per poller session."""
    messages = encode_news(extract_new_articles(polls, ["article_id", "session_id"]))
    return StreamJob("ingest", messages, sink.append, stateful=True)


def new_articles_job(polls: DataFrame, sink: Sink) -> StreamJob:
    """Build a job that appends each article once across all sessions. State is never evicted."""
    new_articles = extract_new_articles(polls, ["article_id"])
    return StreamJob("articles", new_articles, sink.append, stateful=True)
