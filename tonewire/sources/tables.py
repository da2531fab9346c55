"""Readers for the named Parquet tables in a data directory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire import schemas
from tonewire.bounds import collect_bounded
from tonewire.sources.batches import MAX_BATCH_BYTES
from tonewire.sources.model_catalog import ModelCatalog
from tonewire.sources.storage import Folder

TABLE_SCHEMAS = {
    "training_csv": schemas.CSV_LINES_SCHEMA,
    "labelled_sentences": schemas.LABELLED_SENTENCES_SCHEMA,
    "documents": schemas.DOCUMENTS_SCHEMA,
    "stop_words": schemas.STOP_WORDS_SCHEMA,
    "feed_polls": schemas.FEED_POLLS_SCHEMA,
    "news_topic": schemas.MESSAGES_SCHEMA,
    "sentiment_results": schemas.RESULTS_SCHEMA,
    "scored_rows": schemas.SCORED_ROWS_SCHEMA,
    "saved_models": schemas.SAVED_MODELS_SCHEMA,
    "model_weights": schemas.MODEL_WEIGHTS_SCHEMA,
}
MAX_STOP_WORDS = 100_000

# Bytes of compressed text that justify a separate parsing task.
_TEXT_TASK_BYTES = 256 << 10
# Spark's minimum file split size. It also cannot split a row group.
_MIN_SPLIT_BYTES = 4 << 20
_ROW_GROUP_BYTES = 128 << 20


def table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location of table ``name``."""
    return Folder(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``, stored as a single Parquet file or a folder of them."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_folder(spark, data_dir, name).path
    )


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but repartition small tables for per-row parsing or tokenizing."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_folder(spark, data_dir, name)
    )


def repartition_if_small(df: DataFrame, folder: Folder) -> DataFrame:
    """Repartition ``df`` if scanning its ``folder`` would leave at least half the cores idle.

    Large tables are never shuffled here.
    """
    spark, size_bytes = folder.spark, folder.size()
    num_tasks = estimate_text_parallelism(spark, size_bytes)
    if (
        num_tasks > 1
        and not fills_all_cores(spark, size_bytes)
        and _scan_fits_in_tasks(df, size_bytes, num_tasks // 2)
    ):
        return df.repartition(num_tasks)
    return df


def estimate_text_parallelism(spark: SparkSession, size_bytes: int) -> int:
    """Estimate how many cores to use for parsing a table of ``size_bytes``."""
    return min(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / _TEXT_TASK_BYTES)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table's files in place as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # A streaming source accepts a single file only if its path is a glob pattern.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(glob_pattern)


def fills_all_cores(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of ``size_bytes`` has a row group per core, whatever its layout."""
    return size_bytes >= spark.sparkContext.defaultParallelism * _ROW_GROUP_BYTES


def read_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Return the sorted stop words, which are embedded in every model."""
    rows = collect_bounded(
        read_table(spark, data_dir, "stop_words"), MAX_STOP_WORDS, "stop words"
    )
    return tuple(sorted(row.word for row in rows))


def read_model_catalog(spark: SparkSession, data_dir: str) -> ModelCatalog:
    """Read the catalog of saved models, with their weights and the stop words."""
    return ModelCatalog(
        read_table(spark, data_dir, "saved_models"),
        read_table(spark, data_dir, "model_weights"),
        read_stop_words(spark, data_dir),
    )


def _scan_fits_in_tasks(df: DataFrame, size_bytes: int, max_tasks: int) -> bool:
    """Return whether at most ``max_tasks`` scan partitions have rows. Reads only file footers."""
    if len(df.inputFiles()) > max_tasks:
        return False
    if size_bytes <= max_tasks * _MIN_SPLIT_BYTES:
        return True
    return df.select(F.spark_partition_id()).distinct().count() <= max_tasks
