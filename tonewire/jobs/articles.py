"""Maintain a table of each article's latest version, including corrections ingestion drops."""

from pyspark.sql import DataFrame

from tonewire.operators import feed
from tonewire.schemas import ARTICLES_SCHEMA
from tonewire.sources.batches import Batch
from tonewire.sources.merge_table import MergeTable
from tonewire.sources.storage import Folder


def article_table(folder: Folder) -> MergeTable:
    """Return the article table, which has one row per article ID."""
    return MergeTable(folder, ARTICLES_SCHEMA, feed.merge_article_versions)


def merge_polls(table: MergeTable, polls: DataFrame, batch: Batch) -> int | None:
    """Upsert the polled articles into ``table``, skipping batches that were already merged.

    Batch numbers increase, but the data may arrive out of order. A late-arriving poll never
    overwrites a newer version.
    """
    latest_articles = feed.get_latest_articles(
        feed.explode_observations(feed.decode_polls(polls))
    )
    return table.merge(latest_articles, batch)
