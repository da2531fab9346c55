"""A Parquet table with exactly-once batch writes."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tonewire.sources.batches import MAX_BATCH_BYTES, Batch, write_and_count
from tonewire.sources.local_rows import create_local_dataframe
from tonewire.sources.storage import Draft, Folder, VersionedFolder


class BatchTable:
    """Parquet files under ``version=N/<batch>/``, with each batch committed by a single rename.

    Readers never see a partial batch, a retried batch is detected by its existing directory, and
    multiple jobs can append concurrently. Spark's built-in file sink supports only one writer.
    """

    def __init__(self, folder: Folder, schema: str) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._versions = VersionedFolder(folder)

    def has(self, batch: Batch) -> bool:
        """Return whether ``batch`` was committed to the current or an earlier table version."""
        return any(
            (self._versions[n] / str(batch)).exists() for n in self._versions.numbers()
        )

    def append(self, rows: DataFrame, batch: Batch) -> int | None:
        """Append ``rows`` and return the row count, or None if the batch is already committed.

        Only columns in the table schema are written. An empty batch leaves no files.
        """
        if self.has(batch):
            return None
        staging_dir = Draft(self.folder)
        row_count = self._write(rows, staging_dir)
        if row_count:
            staging_dir.publish(self._versions.current() / str(batch))
        else:
            staging_dir.discard()
        return row_count

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        Stop the table's other writers first. The previous version is retained for rollback,
        and streams that read the table must restart from a new checkpoint.
        """
        initial_batches = self._versions.current().names()
        staging_dir = Draft(self.folder)
        row_count = self._write(
            rows, staging_dir / str(Batch(f"rewrite-{uuid.uuid4().hex}"))
        )
        if self._versions.current().names() != initial_batches:
            staging_dir.discard()
            raise RuntimeError(
                f"{self.folder.path} changed while it was being rewritten"
            )
        staging_dir.publish(self._versions.next())
        return row_count

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read(self._versions.current())

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows of ``batch``, provided the table was not replaced or compacted since."""
        return self._read(self._versions.current() / str(batch))

    def stream(self, **options: object) -> DataFrame:
        """Stream existing and newly appended rows, passing ``options`` to Spark's file source."""
        options = {"maxBytesPerTrigger": MAX_BATCH_BYTES, **options}
        reader = self.folder.spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(
            self._versions.current().create().path, recursiveFileLookup=True
        )

    def _read(self, folder: Folder) -> DataFrame:
        if not folder.exists():
            return create_local_dataframe(folder.spark, [], self.schema)
        return folder.spark.read.schema(self.schema).parquet(
            folder.path, recursiveFileLookup=True
        )

    def _write(self, rows: DataFrame, target: Folder) -> int:
        return write_and_count(
            rows.select(*self.schema.names), lambda df: df.write.parquet(target.path)
        )
