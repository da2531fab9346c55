"""Incrementally maintained dashboard and monitoring tables."""

from pyspark.sql import DataFrame

from tonewire.operators import dashboard, delivery
from tonewire.operators.messages import decode_news
from tonewire.schemas import RESULTS_SCHEMA
from tonewire.sources.merge_table import MergeTable, keep_latest_by_key
from tonewire.sources.storage import Folder
from tonewire.streaming.runner import StreamJob


class PanelTables:
    """Exposes the panel tables in a folder to readers and builds the jobs that maintain them."""

    def __init__(self, folder: Folder) -> None:
        self.timeline = MergeTable(
            folder / "timeline", dashboard.TIMELINE_SCHEMA, keep_latest_by_key("time")
        )
        self.totals = MergeTable(
            folder / "totals",
            dashboard.SOURCE_TOTALS_SCHEMA,
            keep_latest_by_key("source"),
        )
        self.load = MergeTable(
            folder / "load",
            delivery.LOAD_METRICS_SCHEMA,
            keep_latest_by_key("interval_start"),
        )
        self.newest = MergeTable(
            folder / "newest", RESULTS_SCHEMA, dashboard.newest_results, max_pending=0
        )

    def jobs(self, results: DataFrame, messages: DataFrame) -> list[StreamJob]:
        """Build all four jobs. Each has its own checkpoint, so they can also run independently."""
        return [
            self.timeline_job(results),
            self.totals_job(results),
            self.newest_job(results),
            self.load_job(messages),
        ]

    def timeline_job(
        self, results: DataFrame, max_lateness: str | None = None
    ) -> StreamJob:
        """Build a job that upserts the per-minute aggregates changed by each batch of results."""
        updates = dashboard.timeline(results, max_lateness)
        return StreamJob("timeline", updates, self.timeline.merge, stateful=True)

    def totals_job(self, results: DataFrame) -> StreamJob:
        """Build a job that upserts running totals for the sources in each batch of results."""
        updates = dashboard.compute_source_totals(results)
        return StreamJob("totals", updates, self.totals.merge, stateful=True)

    def newest_job(self, results: DataFrame) -> StreamJob:
        """Build a job that merges each batch into the stored panel, keeping the latest results."""
        return StreamJob("newest", results, self.newest.merge)

    def load_job(self, messages: DataFrame) -> StreamJob:
        """Build a job that upserts load metrics for the append-time intervals in each batch."""
        updates = delivery.compute_load_metrics(decode_news(messages))
        return StreamJob("load", updates, self.load.merge, stateful=True)
