"""Helpers for building small test tables from Python values."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewire.sources.tables import TABLE_SCHEMAS

START = datetime(2025, 3, 11, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def epoch_ms_at(seconds: float) -> int:
    """Return :func:`timestamp_at` in epoch milliseconds."""
    return round((START.timestamp() + seconds) * 1_000)


def news(
    headline: object, timestamp: object = epoch_ms_at(0), source: object = "Wire"
) -> bytes:
    """Build the JSON-encoded value of a news message."""
    fields = {"headline": headline, "timestamp": timestamp, "source": source}
    return json.dumps(fields, ensure_ascii=False).encode()


def item(
    article_id: object, headline: object = "Profit rose", **others: object
) -> dict:
    """Build a feed response item."""
    fields = {
        "id": article_id,
        "headline": headline,
        "datetime": epoch_ms_at(0) // 1_000,
        "source": "Wire",
    }
    return fields | others


def feed_response_body(*items: object) -> str:
    """Serialize ``items`` as a JSON feed response body."""
    return json.dumps(items, ensure_ascii=False)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write every source table to ``data_dir`` as Parquet; those not in ``tables`` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class StreamInput:
    """A Parquet-backed test source whose ``stream`` emits the rows passed to :meth:`deliver`."""

    def __init__(self, spark: SparkSession, input_dir: Path, schema: str) -> None:
        input_dir.mkdir()
        self._folder = input_dir
        self._schema = schema
        self._deliveries = 0
        self.stream = spark.readStream.schema(schema).parquet(str(input_dir))

    def deliver(self, *rows: tuple) -> None:
        self._deliveries += 1
        path = self._folder / f"{self._deliveries}.parquet"
        pq.write_table(create_arrow_table(self._schema, rows), path)
