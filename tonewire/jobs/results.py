"""Maintenance jobs for the result table. Jobs that modify the table are safe to rerun."""

import logging
import uuid

from pyspark.sql import DataFrame

from tonewire.model import SentimentModel
from tonewire.operators.delivery import count_duplicates, find_missing_stories
from tonewire.operators.messages import encode_news, valid_news
from tonewire.operators.scoring import score
from tonewire.sources.batch_table import BatchTable
from tonewire.sources.batches import Batch, Sink
from tonewire.sources.database import ResultDatabase
from tonewire.sources.storage import materialize

log = logging.getLogger(__name__)


def backfill(
    messages: DataFrame, model: SentimentModel, table: BatchTable | ResultDatabase
) -> Batch:
    """Score and append the distinct stories missing from ``table``, and return their batch."""
    batch = Batch(f"backfill-{uuid.uuid4().hex}")
    missing_stories = find_missing_stories(valid_news(messages), table.read())
    log.info(
        "backfilled %d results", table.append(score(missing_stories, model), batch)
    )
    return batch


def rescore(results: DataFrame, model: SentimentModel, table: BatchTable) -> None:
    """Rescore ``results`` with ``model`` and overwrite the table.

    The previous prediction is preserved if the table has an ``old_sentiment`` column.
    """
    scoring_input = results.drop("confidence", "old_sentiment")
    rescored = score(
        scoring_input.withColumnRenamed("sentiment", "old_sentiment"), model
    )
    log.info("rescored %d results", table.replace(rescored))


def deduplicate_results(results: DataFrame, table: BatchTable) -> DataFrame:
    """Overwrite the table with deduplicated ``results`` and return them with a ``copies`` count."""
    deduplicated = materialize(count_duplicates(results))
    log.info("kept %d different results", table.replace(deduplicated))
    return deduplicated


def republish(results: DataFrame, message_log: Sink) -> None:
    """Republish the headlines in ``results`` as news messages so a scorer can reprocess them."""
    news = results.select(
        "headline", results["ingested_at"].alias("timestamp_ms"), "source"
    )
    batch = Batch(f"history-{uuid.uuid4().hex}")
    log.info("published %d messages", message_log.append(encode_news(news), batch))
