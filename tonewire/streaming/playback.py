"""Play back a stored table as a stream to run streaming jobs over historical data."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tonewire.sources.batches import MAX_BATCH_BYTES
from tonewire.sources.storage import create_scratch_folder
from tonewire.sources.tables import read_table, table_folder, estimate_text_parallelism
from tonewire.streaming.drills import CrashSimulator
from tonewire.streaming.runner import StreamJob, StreamOptions

MIN_BATCHES = 3

_MIN_STATE_PARTITION_BYTES = 512 << 10
_FILE_BYTES = 128 << 20


def compute_range_bounds(df: DataFrame, sort_key: Column, n_ranges: int) -> list[int]:
    """Return inclusive upper bounds that split an integer key into ``n_ranges`` balanced ranges."""
    quantiles = [index / n_ranges for index in range(1, n_ranges)]
    (bounds,) = df.agg(F.percentile_approx(sort_key, quantiles)).first()
    return bounds or []


def build_range_filters(df: DataFrame, sort_key: Column, n_ranges: int) -> list[Column]:
    """Build a filter per range from :func:`compute_range_bounds`. Each row matches exactly one."""
    bound_filters = [
        F.lit(False),
        *(sort_key <= bound for bound in compute_range_bounds(df, sort_key, n_ranges)),
    ]
    return [
        ~previous & current
        for previous, current in pairwise([*bound_filters, F.lit(True)])
    ]


class Playback:
    """Exposes a table in a data folder as a ``stream`` delivered in ``n_slices`` slices.

    The table is copied into slices regardless of size, so jobs always stop and resume between them.
    If ``order_by`` names an integer or timestamp column, slices are range-partitioned on it in
    ascending order. They are then of similar size, or use ``ends`` as inclusive upper bounds (in
    microseconds for a timestamp). ``folder`` is scratch space that can also hold job output.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        order_by: str | None = None,
        *,
        min_slices: int = MIN_BATCHES,
        ends: Sequence[int] = (),
    ) -> None:
        df = read_table(spark, data_dir, table)
        size_bytes = table_folder(spark, data_dir, table).size()
        self.folder = create_scratch_folder(spark, "playback")
        default_n_slices = max(min_slices, math.ceil(size_bytes / MAX_BATCH_BYTES))
        self.n_slices = len(ends) + 1 if ends else default_n_slices
        state_partitions = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            size_bytes // _MIN_STATE_PARTITION_BYTES + 1,
        )
        self.options = StreamOptions(
            self.folder / "checkpoints", None, state_partitions
        )

        # Assign each file to one task, so the file count does not multiply with the task count.
        # Use explicit partition IDs, since hash partitioning would give one task several full files.
        files_per_slice = max(
            estimate_text_parallelism(spark, size_bytes),
            math.ceil(size_bytes / self.n_slices / _FILE_BYTES),
            1,
        )
        sliced = df.withColumn("slice", self._slice(df, order_by, ends))
        partition_id = F.col("slice") * files_per_slice + F.pmod(
            F.hash(*df.columns), F.lit(files_per_slice)
        )
        repartitioned = sliced.repartitionById(
            self.n_slices * files_per_slice, partition_id.cast("int")
        )
        repartitioned.write.parquet((self.folder / "waiting").path, partitionBy="slice")
        self.arrived = (self.folder / "arrived").create()
        reader = spark.readStream.schema(df.schema)
        self.stream = reader.parquet(self.arrived.path, recursiveFileLookup=True)

    def deliver(self, slice_id: int) -> bool:
        """Move a slice to the stream's input folder. Return False if empty or already delivered."""
        slice_folder = self.folder / "waiting" / f"slice={slice_id}"
        if is_pending := slice_folder.exists():
            slice_folder.move_to(self.arrived / str(slice_id))
        return is_pending

    def delivered(self) -> DataFrame:
        """Return the rows delivered so far."""
        reader = self.folder.spark.read.schema(self.stream.schema)
        return reader.parquet(self.arrived.path, recursiveFileLookup=True)

    def run(self, *jobs: StreamJob | CrashSimulator) -> int:
        """Deliver the remaining slices and return how many were delivered.

        After each slice, every job resumes, processes the available data and stops.
        """
        n_delivered = 0
        for slice_id in range(self.n_slices):
            if self.deliver(slice_id):
                n_delivered += 1
                for job in jobs:
                    job.run(self.options)
        return n_delivered

    def _slice(
        self, df: DataFrame, order_by: str | None, ends: Sequence[int]
    ) -> Column:
        if not order_by:
            return F.pmod(F.xxhash64(*df.columns), self.n_slices)
        is_timestamp = isinstance(df.schema[order_by].dataType, TimestampType)
        sort_key = F.unix_micros(order_by) if is_timestamp else F.col(order_by)
        ends = F.lit(
            list(ends or compute_range_bounds(df, sort_key, self.n_slices))
        ).cast("array<bigint>")
        return F.array_size(F.filter(ends, lambda bound: bound < sort_key))
