"""A merge-on-read Parquet table that is updated in batches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonewire.sources.batches import Batch, write_and_count
from tonewire.sources.local_rows import create_local_dataframe
from tonewire.sources.storage import Draft, Folder

Combine = Callable[[DataFrame], DataFrame]

_FULL = "full"
_CHANGES = "changes"
_SINCE = "since"
# A part is compacted only if the newer parts total at least this fraction of its size.
_COMPACTION_SIZE_RATIO = 0.5


def keep_latest_by_key(*keys: str) -> Combine:
    """Build an upsert function that keeps the row from the latest batch for each key."""

    def combine(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(
            *(F.max_by(name, "batch_no").alias(name) for name in value_cols)
        )

    return combine


class _Part(NamedTuple):
    """One batch's output folder: a full snapshot, a delta, or a compacted range of deltas."""

    number: int
    kind: str
    writer: str

    @property
    def name(self) -> str:
        return f"{self.number:012d}.{self.kind}.{self.writer}"

    @property
    def first(self) -> int:
        """The first batch number that this part covers."""
        if self.kind == _FULL:
            return 0
        return (
            self.number
            if self.kind == _CHANGES
            else int(self.kind.removeprefix(_SINCE))
        )


class MergeTable:
    """A single-writer table that merges each numbered batch exactly once.

    A batch writes only its changed rows. On read, ``combine`` reduces the stored rows and deltas,
    each tagged with its ``batch_no``, to the current table state. Once there are ``max_pending``
    parts, the newest are compacted into one. An older part is included only when the newer ones
    are comparable in total size, so small batches never rewrite a large table.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        combine: Combine | None = None,
        max_pending: int = 24,
    ) -> None:
        self.folder = folder
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, batch_no bigint"
        self._combine = combine or (lambda df: df)
        self._max_pending = max_pending

    def read(self) -> DataFrame:
        """Return the current table state."""
        parts = self._live_parts()
        df = self._stored(parts)
        has_deltas = any(part.kind != _FULL for part in parts)
        return (self._combine(df) if has_deltas else df).select(*self._columns)

    def has(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been applied."""
        parts = self._live_parts()
        if parts and parts[-1].writer != batch.writer:
            raise ValueError(
                f"{self.folder.path} belongs to writer {parts[-1].writer}, not {batch.writer}; "
                "a job with a new checkpoint needs a new table"
            )
        return bool(parts) and batch.number <= parts[-1].number

    def merge(self, df: DataFrame, batch: Batch) -> int | None:
        """Merge ``df``; return the number of rows written, or None if already applied."""
        parts = self._live_parts()
        if len(parts) < self._max_pending:
            return self._write(df, batch, _CHANGES)
        parts_to_compact, total_size = [], 0
        for part in reversed(parts):
            part_size = (self.folder / part.name).size()
            if (
                parts_to_compact
                and self._max_pending
                and total_size < part_size * _COMPACTION_SIZE_RATIO
            ):
                break
            parts_to_compact.append(part)
            total_size += part_size
        merged_df = self._combine(
            self._numbered(df, batch).unionByName(self._stored(parts_to_compact))
        )
        is_full = len(parts_to_compact) == len(parts)
        return self._write(
            merged_df,
            batch,
            _FULL if is_full else f"{_SINCE}{parts_to_compact[-1].first}",
        )

    def replace(self, df: DataFrame, batch: Batch) -> int | None:
        """Overwrite the table with ``df``; return the row count, or None if already applied."""
        return self._write(df, batch, _FULL)

    def replaced(self) -> list[Folder]:
        """List the superseded parts. A process deletes only those that it wrote."""
        parts = self._parts()
        active_parts = _get_active_parts(parts)
        return [self.folder / part.name for part in parts if part not in active_parts]

    def _write(self, df: DataFrame, batch: Batch, kind: str) -> int | None:
        if self.has(batch):
            return None
        if kind != _CHANGES:
            # Parts that this write supersedes stay until the next cleanup, as they may be in use.
            for folder in self.replaced():
                folder.remove_if_made_here()
        staging_dir = Draft(self.folder)
        row_count = write_and_count(
            self._numbered(df, batch),
            lambda output_df: output_df.write.parquet(staging_dir.path),
        )
        staging_dir.publish(self.folder / _Part(batch.number, kind, batch.writer).name)
        return row_count

    def _numbered(self, df: DataFrame, batch: Batch) -> DataFrame:
        return df.select(
            *self._columns, F.lit(batch.number).cast("bigint").alias("batch_no")
        )

    def _parts(self) -> list[_Part]:
        split_names = (
            name.split(".", 2) for name in self.folder.names() if name[0].isdigit()
        )
        return [
            _Part(int(number), kind, writer) for number, kind, writer in split_names
        ]

    def _live_parts(self) -> list[_Part]:
        return _get_active_parts(self._parts())

    def _stored(self, parts: list[_Part]) -> DataFrame:
        spark = self.folder.spark
        if not parts:
            return create_local_dataframe(spark, [], self._stored_schema)
        paths = [f"{self.folder.path}/{part.name}" for part in parts]
        return spark.read.schema(self._stored_schema).parquet(*paths)


def _get_active_parts(parts: list[_Part]) -> list[_Part]:
    """Return the parts not superseded by a later one. ``parts`` must be in batch order."""
    active_parts: list[_Part] = []
    for part in parts:
        active_parts = [
            *(earlier for earlier in active_parts if earlier.number < part.first),
            part,
        ]
    return active_parts
