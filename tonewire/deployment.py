"""Build the message log, tables and model store from the application settings."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tonewire.operators.labelled import parse_csv_examples, infer_csv_layout
from tonewire.settings import Settings
from tonewire.sources.csv_files import read_csv_lines
from tonewire.sources.database import ResultDatabase
from tonewire.sources.day_table import DayPartitionedTable
from tonewire.sources.feed_polls import read_poll_stream
from tonewire.sources.message_log import FolderLog, KafkaLog, open_log
from tonewire.sources.model_store import ModelStore
from tonewire.sources.storage import Folder, runs_in_one_process, get_shared_folder
from tonewire.streaming.runner import StreamOptions


class Deployment:
    """Factory for the sources and sinks used by the commands."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.paths = settings.paths

    def folder(self, path: str) -> Folder:
        """Return the folder at ``path``.

        On a cluster, a relative path must not resolve to the local filesystem.
        """
        folder = Folder(self.spark, path)
        is_local = folder.uri.startswith("file:") and not path.startswith(
            ("/", "file:")
        )
        if is_local and not runs_in_one_process(self.spark):
            raise ValueError(
                f"{path} is on this machine only; name a folder that executors reach"
            )
        return folder

    def csv_lines(self) -> DataFrame:
        return read_csv_lines(self.spark, self.paths.csv)

    def examples(self, path: str | None = None) -> DataFrame:
        """Read labelled examples from the CSV files at ``path`` (default: the training files)."""
        lines = read_csv_lines(self.spark, path or self.paths.csv)
        return parse_csv_examples(lines, infer_csv_layout(lines))

    def polls(self) -> DataFrame:
        """Read the landed feed responses as a streaming DataFrame."""
        return read_poll_stream(self.folder(self.paths.responses))

    def model_store(self) -> ModelStore:
        return ModelStore(self.folder(self.paths.model))

    def message_log(self) -> FolderLog | KafkaLog:
        return open_log(self.settings.kafka, self.folder(self.paths.log))

    def results(self, to_append: bool = False) -> DayPartitionedTable | ResultDatabase:
        """Return the database result table if configured, otherwise the file-based one."""
        if not self.settings.database.url:
            return self.result_files()
        database = ResultDatabase(self.spark, self.settings.database)
        if to_append:
            database.create_if_missing()
        return database

    def result_files(self) -> DayPartitionedTable:
        """Return the file-based result table, for jobs that stream, compact or overwrite it."""
        if self.settings.database.url:
            raise ValueError(
                "this job works on the results folder, but results go to a database"
            )
        return DayPartitionedTable(
            self.folder(self.paths.results), compaction=self.settings.compaction
        )

    def checkpoints(self) -> Folder:
        """Return the checkpoint location for streaming queries.

        The default location includes a hash of the message log's address, so deployments sharing
        a cluster do not resume from one another's checkpoints.
        """
        if self.paths.checkpoints:
            return self.folder(self.paths.checkpoints)
        if not self.spark.conf.get("spark.checkpoint.dir", None):
            raise ValueError(
                "a stream needs spark.checkpoint.dir or paths.checkpoints to resume"
            )
        kafka = self.settings.kafka
        log_address = (
            f"{kafka.servers}/{kafka.topic}"
            if kafka.servers
            else self.folder(self.paths.log).uri
        )
        log_hash = hashlib.sha256(log_address.encode()).hexdigest()[:16]
        return get_shared_folder(self.spark) / f"streams-{log_hash}"

    def stream_options(self, once: bool) -> StreamOptions:
        """Return options to run indefinitely or, with ``once``, process available data and stop."""
        return StreamOptions(
            self.checkpoints(), None if once else self.settings.batch_interval_s
        )
