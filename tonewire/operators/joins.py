"""Joins on skewed keys, such as labels or model ids."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20

_SALT_BUCKETS = 32


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must be unique on ``key``.

    Measures the lookup table and broadcasts it if it is small enough. Otherwise the join key is
    salted to reduce skew, and adaptive query execution can split the partitions further.
    """
    (size_bytes,) = lookup_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    if (size_bytes or 0) <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), key, "left")
    salt_col = f"salt_{uuid.uuid4().hex}"
    salted_df = df.withColumn(salt_col, F.spark_partition_id() % _SALT_BUCKETS)
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [key, salt_col], "left").drop(salt_col)
