"""Build DataFrames from small reports computed on the driver."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null.

    The rows are transferred to the JVM through Arrow, so reading them starts no Python workers.
    """
    return spark.createDataFrame(to_arrow_table(rows, schema), _to_struct_type(schema))


def to_arrow_table(rows: Sequence[Mapping], schema: StructType | str) -> pa.Table:
    """Convert ``rows`` to an Arrow table with the given Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(_to_struct_type(schema)))


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
