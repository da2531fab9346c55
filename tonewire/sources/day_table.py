"""The live results table: batches partitioned by UTC day and compacted periodically."""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F

from tonewire.functions.epoch import DAY_MS
from tonewire.operators.dashboard import filter_time_range
from tonewire.schemas import RESULTS_SCHEMA
from tonewire.session import session_setting
from tonewire.settings import CompactionSettings
from tonewire.sources.batch_table import BatchTable
from tonewire.sources.batches import Batch, write_and_count
from tonewire.sources.local_rows import create_local_dataframe
from tonewire.sources.partitioned import balanced_by_day, with_event_day, write_by_day
from tonewire.sources.storage import Draft, Folder

log = logging.getLogger(__name__)

_COMPACTION_PREFIX = "merged_"
_EPOCH = date(1970, 1, 1)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class DayPartition(NamedTuple):
    """A day partition within the output folder of a batch or compaction."""

    part: str
    day: str


class _Compaction(NamedTuple):
    """A compaction manifest: the active partitions and the last batch they cover per writer."""

    number: int
    pieces: list[DayPartition]
    last_batches: dict[str, int]

    def covers(self, batch: Batch) -> bool:
        return batch.number <= self.last_batches.get(batch.writer, -1)


class DayPartitionedTable(BatchTable):
    """A :class:`BatchTable` whose batches are partitioned by the day of ``ingested_at``.

    Like a batch, a compaction is committed with one atomic rename, together with a manifest of the
    active partitions, so an interruption never loses or duplicates rows. Readers scan only the
    partitions in the manifest and any later batches. Each writer must append its batches in order.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str = RESULTS_SCHEMA,
        compaction: CompactionSettings = CompactionSettings(),
    ) -> None:
        super().__init__(folder, schema)
        self._compaction = compaction

    def has(self, batch: Batch) -> bool:
        versions = (self._versions[number] for number in self._versions.numbers())
        return super().has(batch) or any(
            _read_latest_compaction(v).covers(batch) for v in versions
        )

    def append(self, df: DataFrame, batch: Batch) -> int | None:
        """Append a batch, then compact the table if the configured interval is reached."""
        row_count = super().append(df, batch)
        interval = self._compaction.every_batches
        if interval and (batch.number + 1) % interval == 0:
            self.compact()
        return row_count

    def read(self) -> DataFrame:
        return self.between()

    def between(
        self, since_ms: int | None = None, until_ms: int | None = None
    ) -> DataFrame:
        """Return the rows in ``[since_ms, until_ms)``, pruning partitions outside the range."""
        return filter_time_range(
            self._days(_make_partition_filter(since_ms, until_ms)), since_ms, until_ms
        )

    def newest_ms(self) -> int | None:
        """Return the maximum ``ingested_at``, read from the latest day's partitions."""
        day_starts = [
            _day_start_ms(partition.day) for partition in self._content().pieces
        ]
        latest_day_ms = max(
            (start for start in day_starts if start is not None), default=None
        )
        return self.between(latest_day_ms).agg(F.max("ingested_at")).first()[0]

    def stream(self, **options: object) -> DataFrame:
        if _read_latest_compaction(self._versions.current()).number:
            raise ValueError(
                f"{self.folder.path} is compacted, so its files cannot be followed"
            )
        return super().stream(**options)

    def compact(self) -> int:
        """Compact each day's small files to the target size; return the number of days rewritten.

        Concurrent appends are safe. Days with at most one small file are skipped. Superseded
        files are deleted if this process wrote them; :meth:`replaced` lists the others.
        """
        current_version = self._versions.current()
        snapshot = self._content()
        small_partitions, file_counts = self._plan_compaction(snapshot.pieces)
        if not small_partitions:
            return 0
        staging_dir = Draft(self.folder)
        df = with_event_day(self._load(self._reader(), small_partitions))
        write_by_day(_repartition_by_output_file(df, file_counts), staging_dir)

        name = f"{_COMPACTION_PREFIX}{snapshot.number + 1:012d}"
        compacted = [
            DayPartition(name, day) for day in _list_day_partitions(staging_dir)
        ]
        partitions = [*sorted(set(snapshot.pieces) - set(small_partitions)), *compacted]
        staging_dir.write_text(
            "_content.json", json.dumps([partitions, snapshot.last_batches])
        )
        staging_dir.publish(current_version / name)
        for folder in self.replaced():
            folder.remove_if_made_here()
        log.info("merged %d pieces of %d days", len(small_partitions), len(compacted))
        return len(compacted)

    def replaced(self) -> list[Folder]:
        """List the folders superseded by compaction, which readers no longer open."""
        current_version = self._versions.current()
        manifest = _read_latest_compaction(current_version)
        active_days = defaultdict(set)
        for partition in manifest.pieces:
            active_days[partition.part].add(partition.day)
        folders = []
        for name in current_version.names():
            if name in active_days:
                stale_days = (
                    set(_list_day_partitions(current_version / name))
                    - active_days[name]
                )
                folders += (
                    current_version / f"{name}/{day}" for day in sorted(stale_days)
                )
            elif _is_compaction(name):
                folders += (
                    [current_version / name]
                    if _parse_compaction_number(name) < manifest.number
                    else []
                )
            elif manifest.covers(Batch.named(name)):
                folders.append(current_version / name)
        return folders

    @property
    def _cores(self) -> int:
        return self.folder.spark.sparkContext.defaultParallelism

    def _write(self, df: DataFrame, target: Folder) -> int:
        with balanced_by_day(df.select(*self.schema.names)) as balanced_df:
            return write_and_count(
                balanced_df, lambda output_df: write_by_day(output_df, target)
            )

    def _content(self) -> _Compaction:
        """Return the current snapshot: the latest compaction plus all subsequent batches."""
        current_version = self._versions.current()
        manifest = _read_latest_compaction(current_version)
        partitions = list(manifest.pieces)
        last_batches = dict(manifest.last_batches)
        batches = (
            Batch.named(name)
            for name in current_version.names()
            if not _is_compaction(name)
        )
        for batch in sorted(batch for batch in batches if not manifest.covers(batch)):
            partitions += (
                DayPartition(str(batch), day)
                for day in _list_day_partitions(current_version / str(batch))
            )
            last_batches[batch.writer] = batch.number
        return _Compaction(manifest.number, partitions, last_batches)

    def _days(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        """Read the matching day partitions, retrying if a compaction commits during listing."""
        while True:
            snapshot = self._content()
            partitions = [
                partition
                for partition in snapshot.pieces
                if partition_filter(partition.day)
            ]
            if partitions:
                df = self._load(self._reader(), partitions)
            else:
                df = create_local_dataframe(self.folder.spark, [], self.schema)
            if (
                _read_latest_compaction(self._versions.current()).number
                == snapshot.number
            ):
                return df

    def _reader(self) -> DataFrameReader:
        return self.folder.spark.read.format("parquet").schema(self.schema)

    def _load(
        self, reader: DataFrameReader, partitions: Iterable[DayPartition]
    ) -> DataFrame:
        root = self._versions.current().path
        paths = [f"{root}/{partition.part}/{partition.day}" for partition in partitions]
        # Cap listing parallelism; otherwise Spark launches one task per folder.
        with session_setting(
            self.folder.spark, _LISTING_PARALLELISM_KEY, str(self._cores)
        ):
            return reader.load(paths, recursiveFileLookup=True)

    def _plan_compaction(
        self, partitions: list[DayPartition]
    ) -> tuple[list[DayPartition], dict[str, int]]:
        """Return the partitions to compact and the number of output files for each day."""
        if not partitions:
            return [], {}
        target_bytes = self._compaction.target_file_mb * 2**20
        files_df = self._load(self.folder.spark.read.format("binaryFile"), partitions)
        part, day = (F.element_at(F.split("path", "/"), index) for index in (-3, -2))
        day_stats = (
            files_df.groupBy(part.alias("part"), day.alias("day"))
            .agg(F.count("*").alias("files"), F.sum("length").alias("size"))
            .filter(F.col("size") < F.col("files") * target_bytes / 2)
            .groupBy("day")
            .agg(F.collect_list("part"), F.sum("size"), F.sum("files").alias("files"))
            .filter("files > 1")
            .collect()
        )
        small_partitions = [
            DayPartition(part, day) for day, parts, _, _ in day_stats for part in parts
        ]
        return small_partitions, {
            day: math.ceil(size / target_bytes) for day, _, size, _ in day_stats
        }


def _repartition_by_output_file(
    df: DataFrame, file_counts: dict[str, int]
) -> DataFrame:
    """Repartition a file scan evenly across each day's output files, with one task per file.

    Partition ids are explicit because hash partitioning would send several full files to one task.
    Rows are assigned by source file and row index, which also spreads duplicate rows and is
    deterministic across retries.
    """
    partition_offsets = accumulate(file_counts.values(), initial=0)
    layout = [
        {"day": day, "files": count, "first": offset}
        for (day, count), offset in zip(file_counts.items(), partition_offsets)
    ]
    layout_df = create_local_dataframe(
        df.sparkSession, layout, "day string, files int, first int"
    )
    day_folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    file_index = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), layout_df["files"]
    )
    partition_id_col = f"task_{uuid.uuid4().hex}"
    return (
        df.join(F.broadcast(layout_df), day_folder == layout_df["day"], "left")
        .select(
            df["*"],
            (layout_df["first"] + file_index).cast("int").alias(partition_id_col),
        )
        .repartitionById(sum(file_counts.values()), partition_id_col)
        .drop(partition_id_col)
    )


def _is_compaction(name: str) -> bool:
    return (
        name.startswith(_COMPACTION_PREFIX)
        and name.removeprefix(_COMPACTION_PREFIX).isdigit()
    )


def _parse_compaction_number(name: str) -> int:
    return int(name.removeprefix(_COMPACTION_PREFIX))


def _read_latest_compaction(version: Folder) -> _Compaction:
    name = max(filter(_is_compaction, version.names()), default=None)
    if not name:
        return _Compaction(0, [], {})
    partitions, last_batches = json.loads((version / name).read_text("_content.json"))
    return _Compaction(
        _parse_compaction_number(name),
        [DayPartition(*entry) for entry in partitions],
        last_batches,
    )


def _list_day_partitions(folder: Folder) -> list[str]:
    names = folder.names()
    if any(name.endswith(".parquet") for name in names):
        raise ValueError(
            f"{folder.path} is not divided by day; read it as a BatchTable"
        )
    return [name for name in names if name.startswith("event_day=")]


def _start_ms(day: date) -> int:
    return (day - _EPOCH).days * DAY_MS


def _day_start_ms(name: str) -> int | None:
    """Return a day partition's start in epoch milliseconds, or None outside years 1 to 9999."""
    try:
        return _start_ms(date.fromisoformat(name.removeprefix("event_day=")))
    except ValueError:
        return None


def _make_partition_filter(
    since_ms: int | None, until_ms: int | None
) -> Callable[[str], bool]:
    """Build a predicate that checks whether a day partition may overlap the time range."""
    lower_bound = -math.inf if since_ms is None else since_ms
    upper_bound = math.inf if until_ms is None else until_ms
    exceeds_date_range = lower_bound < _start_ms(date.min) or upper_bound > _start_ms(
        date.max
    )

    def overlaps(name: str) -> bool:
        start = _day_start_ms(name)
        return (
            exceeds_date_range
            if start is None
            else lower_bound - DAY_MS < start < upper_bound
        )

    return overlaps
