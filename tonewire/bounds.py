"""Row limit guard for collecting small tables, such as labels or stop words, to the driver."""

from pyspark.sql import DataFrame, Row


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return rows
