"""The news message log between producers and the scorer, backed by a Kafka topic or a folder.

Both backends accept rows with a binary ``value`` and return ``schemas.MESSAGES_SCHEMA`` rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.operators.joins import join_lookup_table
from tonewire.schemas import MESSAGES_SCHEMA
from tonewire.settings import KafkaSettings
from tonewire.sources.batch_table import BatchTable
from tonewire.sources.batches import Batch, cached
from tonewire.sources.storage import Draft, Folder

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


class FolderLog:
    """A Parquet-backed log that appends each producer's batches exactly once.

    Each file is a separate log partition. ``trace`` is a DDL string of lineage columns that are
    stored alongside the messages.
    """

    def __init__(self, folder: Folder, trace: str | None = None) -> None:
        self._table = BatchTable(
            folder, f"{MESSAGES_SCHEMA}, {trace}" if trace else MESSAGES_SCHEMA
        )

    def append(self, df: DataFrame, batch: Batch) -> int | None:
        """Append the messages, assigning each a partition id, offset and the current timestamp."""
        metadata_cols = {
            "partition_id": F.xxhash64(F.lit(str(batch)), F.spark_partition_id()),
            "msg_offset": F.monotonically_increasing_id() % _ROWS_PER_TASK,
            "appended_at": F.current_timestamp(),
        }
        return self._table.append(df.withColumns(metadata_cols), batch)

    def read(self) -> DataFrame:
        return self._table.read()

    def stream(self) -> DataFrame:
        """Stream the log from the beginning. Files that expire before they are read are skipped."""
        return self._table.stream(ignoreMissingFiles=True)


class KafkaLog:
    """A Kafka-backed log. Requires Spark's Kafka connector; retried batches are sent again."""

    def __init__(self, spark: SparkSession, settings: KafkaSettings) -> None:
        self._spark = spark
        self._topic = settings.topic
        self._options = {
            "kafka.bootstrap.servers": settings.servers,
            **settings.options,
        }

    def append(self, df: DataFrame, batch: Batch) -> int:
        """Send the values as unkeyed messages, each acknowledged by its partition leader."""
        options = {"topic": self._topic, "kafka.acks": "1", **self._options}
        with cached(df.select("value")) as values_df:
            if row_count := values_df.count():
                values_df.write.save(format="kafka", mode="append", **options)
        return row_count

    def read(self) -> DataFrame:
        """Read all messages retained in the topic."""
        options = {**self._reading_options(), "startingOffsets": "earliest"}
        return _as_messages(self._spark.read.load(format="kafka", **options))

    def stream(self) -> DataFrame:
        """Stream the topic from its latest offsets. Offsets that expire unread are skipped."""
        return _as_messages(
            self._spark.readStream.load(format="kafka", **self._reading_options())
        )

    def _reading_options(self) -> dict[str, str]:
        defaults = {"startingOffsets": "latest", "failOnDataLoss": "false"}
        return {"subscribe": self._topic, **defaults, **self._options}


def start_from_latest_offsets(
    stream_df: DataFrame, existing_df: DataFrame, offsets_dir: Folder
) -> DataFrame:
    """Skip a file log's messages in ``existing_df``, like Kafka's ``startingOffsets=latest``.

    The first call saves each partition's last offset to ``offsets_dir``, which should be next to
    the consumer's checkpoint. Later calls reuse those offsets, so a restart skips no new messages.
    """
    end_offsets_df = existing_df.groupBy("partition_id").agg(
        F.max("msg_offset").alias("_end")
    )
    if not offsets_dir.exists():
        staging_dir = Draft(offsets_dir.parent)
        end_offsets_df.write.parquet(staging_dir.path)
        staging_dir.publish(offsets_dir)
    joined_df = join_lookup_table(
        stream_df,
        offsets_dir.spark.read.schema(end_offsets_df.schema).parquet(offsets_dir.path),
        "partition_id",
    )
    return joined_df.filter("_end IS NULL OR msg_offset > _end").drop("_end")


def open_log(kafka: KafkaSettings, folder: Folder) -> FolderLog | KafkaLog:
    """Open the Kafka log if bootstrap servers are configured, otherwise the log in ``folder``."""
    return KafkaLog(folder.spark, kafka) if kafka.servers else FolderLog(folder)


def _as_messages(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
        "value",
    )
