"""Tests for the live results table: partition pruning, idempotent appends and compaction."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_values, get_writer_task_ids
from tests.rows import create_df
from tonewire.functions.epoch import DAY_MS
from tonewire.schemas import RESULTS_SCHEMA
from tonewire.settings import CompactionSettings
from tonewire.sources import storage
from tonewire.sources.batch_table import BatchTable
from tonewire.sources.batches import Batch
from tonewire.sources.day_table import DayPartitionedTable


@pytest.fixture
def table(folder):
    return DayPartitionedTable(folder)


def append(table, batch_id, *timestamps_ms):
    df = create_df(
        table.folder.spark,
        RESULTS_SCHEMA,
        [("Loss", "negative", 0.5, ms, "") for ms in timestamps_ms],
    )
    return table.append(df, Batch("job", batch_id))


def collect_ingestion_times(df):
    return collect_sorted_values(df, "ingested_at")


def get_scanned_days(df):
    return sorted(
        file.split("/")[-2].removeprefix("event_day=") for file in df.inputFiles()
    )


def test_time_range_prunes_day_partitions(table):
    append(table, 0, -DAY_MS - 1, -DAY_MS, -1, 0, DAY_MS - 1, DAY_MS, -(2**63), 10**15)
    across_epoch_df = table.between(-1, DAY_MS)
    assert collect_ingestion_times(across_epoch_df) == [-1, 0, DAY_MS - 1]
    assert get_scanned_days(across_epoch_df) == ["1969-12-31", "1970-01-01"]
    assert get_scanned_days(table.between(-DAY_MS, 0)) == ["1969-12-31"]
    assert get_scanned_days(table.between(5 * DAY_MS, 6 * DAY_MS)) == []
    assert collect_ingestion_times(table.between(until_ms=-DAY_MS)) == [
        -(2**63),
        -DAY_MS - 1,
    ]
    assert table.newest_ms() == 10**15


def test_compaction_preserves_rows_and_skips_single_file_partitions(table, tmp_path):
    extreme_timestamps = [-(2**63), -(10**14), 10**15]
    append(table, 0, -1, 5, 5, *extreme_timestamps)
    append(table, 1, 5, 7, *extreme_timestamps)
    single_file = table.between(-DAY_MS, 0).inputFiles()
    assert table.compact() == 4
    assert collect_ingestion_times(table.read()) == sorted(
        [-1, 5, 5, 5, 7, *extreme_timestamps * 2]
    )
    assert table.between(-DAY_MS, 0).inputFiles() == single_file
    assert len(table.read().inputFiles()) == len(list(tmp_path.rglob("*.parquet"))) == 5
    assert table.compact() == 0 and table.replaced() == []


def test_appends_remain_idempotent_after_compaction(folder):
    table = DayPartitionedTable(folder, compaction=CompactionSettings(every_batches=2))
    assert [
        append(table, batch_id, batch_id) for batch_id in (0, 0, 1, 0, 1, 2, 3)
    ] == [*(1, None, 1, None, None, 1, 1)]
    assert (
        collect_ingestion_times(table.read()) == [0, 1, 2, 3]
        and len(table.read().inputFiles()) == 1
    )
    table.replace(table.read().filter("ingested_at > 0"))
    assert append(table, 2, 2) is None and collect_ingestion_times(table.read()) == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("step", ["Draft.publish", "Folder.remove_if_made_here"])
def test_failed_compaction_does_not_lose_or_duplicate_rows(table, monkeypatch, step):
    for batch_id in range(2):
        append(table, batch_id, 5)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(f"tonewire.sources.storage.{step}", Mock(side_effect=OSError))
        table.compact()
    assert collect_ingestion_times(table.read()) == [5, 5]
    append(table, 2, 6)
    table.compact()
    assert collect_ingestion_times(table.read()) == [5, 5, 6] and table.replaced() == []


def test_replaced_files_of_another_process_are_listed_but_never_read(
    table, monkeypatch
):
    for batch_id in range(2):
        append(table, batch_id, 5)
    monkeypatch.setattr(storage, "_published", set())
    table.compact()
    assert [folder.path.split("/")[-1] for folder in table.replaced()] == [
        "job-0",
        "job-1",
    ]
    assert collect_ingestion_times(table.read()) == [5, 5]
    with pytest.raises(ValueError, match="cannot be followed"):
        table.stream()


def test_compaction_splits_large_partition_by_target_file_size(spark, folder):
    table = DayPartitionedTable(
        folder, "ingested_at bigint, noise bigint", CompactionSettings(0.125)
    )
    for batch_id in range(6):
        df = spark.range(3_000, numPartitions=1).toDF("ingested_at")
        table.append(
            df.withColumn("noise", F.xxhash64("ingested_at")), Batch("job", batch_id)
        )
    table.compact()
    assert len(table.read().inputFiles()) == 2
    assert table.read().count() == 18_000


def test_compaction_uses_one_task_per_output_file(spark, table):
    timestamps_ms = [
        day * DAY_MS for day in range(spark.sparkContext.defaultParallelism + 1)
    ]
    for batch_id in range(2):
        append(table, batch_id, *timestamps_ms)
    table.compact()
    assert get_writer_task_ids(table.read()) == list(range(len(timestamps_ms)))
    assert collect_ingestion_times(table.read()) == sorted(timestamps_ms * 2)


def test_compaction_distributes_duplicate_rows_across_files(folder, tmp_path):
    for batch_id in range(6):
        append(DayPartitionedTable(folder), batch_id, *[5, 10**15] * 100)
    partition_mb = (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) / 2 / 2**20
    )
    table = DayPartitionedTable(
        folder, compaction=CompactionSettings(0.75 * partition_mb)
    )
    table.compact()
    assert get_writer_task_ids(table.read()) == [0, 1, 2, 3]
    assert (
        max(
            collect_sorted_values(
                table.read().groupBy("_metadata.file_name").count(), "count"
            )
        )
        < 400
    )
    assert collect_ingestion_times(table.read()) == [5] * 600 + [10**15] * 600


def test_reading_unpartitioned_table_raises_instead_of_returning_empty(table, folder):
    append(BatchTable(folder, RESULTS_SCHEMA), 0, 5)
    with pytest.raises(ValueError, match="not divided by day"):
        table.read()
