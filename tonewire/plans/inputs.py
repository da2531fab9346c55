"""Input datasets and helpers shared by multiple queries."""

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.model import SentimentModel
from tonewire.operators.messages import valid_news
from tonewire.settings import DatabaseSettings, load_settings
from tonewire.sources.database import ResultDatabase
from tonewire.sources.storage import runs_in_one_process
from tonewire.sources.tables import read_model_catalog, read_table, read_text_table

SENTENCE_KEY = ("sentence_id",)


def read_sentences(
    spark: SparkSession, data_dir: str, for_text_work: bool = True
) -> DataFrame:
    """Read ``(sentence_id, text, label)`` for every non-null sentence, regardless of label."""
    read_fn = read_text_table if for_text_work else read_table
    df = read_fn(spark, data_dir, "labelled_sentences")
    return df.toDF("sentence_id", "text", "label").filter(F.col("text").isNotNull())


def examples(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] | None = None,
    for_text_work: bool = True,
) -> DataFrame:
    """Filter :func:`read_sentences` to the given ``labels``, or to any non-null label by default."""
    label_filter = (
        F.col("label").isin(*labels) if labels else F.col("label").isNotNull()
    )
    return read_sentences(spark, data_dir, for_text_work).filter(label_filter)


def read_logged_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the valid messages in the stored log."""
    return valid_news(read_text_table(spark, data_dir, "news_topic"))


def load_latest_model(spark: SparkSession, data_dir: str) -> SentimentModel:
    """Load the most recently saved model."""
    return read_model_catalog(spark, data_dir).load_newest()


def prepare_empty_result_table(spark: SparkSession) -> DatabaseSettings:
    """Return the settings for an empty result table, creating the table if it is missing.

    Uses the configured database, falling back to an embedded one visible only to this process.
    Raises ``ValueError`` if the table is not empty, so a query never appends to live results.
    """
    settings = load_settings().database
    if not settings.url:
        if not runs_in_one_process(spark):
            raise ValueError(
                "set DATABASE_URL: executors cannot reach an embedded database"
            )
        settings = replace(
            settings, url=f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        )
    database = ResultDatabase(spark, settings)
    database.create_if_missing()
    if not database.is_empty():
        raise ValueError(
            f"{settings.table} has rows already; name a new table in DATABASE_TABLE"
        )
    return settings
