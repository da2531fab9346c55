"""Fault injection for testing recovery from a crash between a sink write and its commit."""

import logging
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tonewire.sources.batches import Batch
from tonewire.streaming.runner import StreamJob, StreamOptions

log = logging.getLogger(__name__)


class CrashSimulator:
    """Makes a job fail once, after writing a batch but before committing it to the checkpoint."""

    def __init__(self, job: StreamJob, batch_number: int) -> None:
        self.crashed = False
        self._job = job
        self._batch_number = batch_number

    def run(self, options: StreamOptions) -> None:
        """Run the job, restarting it from its checkpoint if the injected failure occurs."""
        if not self.crashed:
            try:
                replace(self._job, write=self._write_then_fail).run(options)
                return
            except StreamingQueryException:
                if not self.crashed:
                    raise
                log.info("%s: restarting after the drill's failure", self._job.name)
        self._job.run(options)

    def _write_then_fail(self, batch_df: DataFrame, batch: Batch) -> int | None:
        rows_written = self._job.write(batch_df, batch)
        if batch.number == self._batch_number:
            self.crashed = True
            raise RuntimeError(
                f"recovery drill: failing on purpose after batch {batch.number}"
            )
        return rows_written
