"""Shared sink utilities: batch identifiers and row counting during writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Streams read a file backlog in micro-batches of this size, so a failure reprocesses only one.
MAX_BATCH_BYTES = 256 << 30


@dataclass(frozen=True, order=True)
class Batch:
    """A batch identifier. It is stable across retries, so sinks can detect duplicate writes."""

    writer: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"

    @classmethod
    def named(cls, name: str) -> Self:
        """Parse a batch identifier from its ``<writer>-<number>`` string form."""
        writer, _, number = name.rpartition("-")
        return cls(writer, int(number))


class Sink(Protocol):
    """A destination that supports appending batches of rows."""

    def append(self, rows: DataFrame, batch: Batch) -> int | None:
        """Write ``rows`` and return their count, or None without reading them if already committed."""


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Write ``rows`` to files with ``write_fn`` and return the row count without a second pass.

    Do not use with JDBC or Kafka: their writers run a separate plan that the observation misses.
    """
    observation = Observation()
    write_fn(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in the ``with`` block, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
