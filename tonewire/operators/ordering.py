"""Ranking, row numbering and gap detection without shuffling an entire group to one task."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewire.sources.storage import materialize

# Positions are bucketed into blocks of 2**12, then into progressively wider ranges by dropping more
# low-order bits. This caps each window partition at 2**20 rows for any 64-bit positions.
_BLOCK_BITS = 12
_RANGE_BITS = (32, 52)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``limit`` rows
    per group, regardless of group size.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a global zero-based row number, sorted by ``order_by``, which must have no ties.

    Rows are numbered within each partition of a distributed sort, then offset by the sizes of the
    preceding partitions. Only one summary row per partition is collected to the driver.
    """
    sorted_df = materialize_fn(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offsets, preceding_rows = [], 0
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    for partition_id, min_row_id, n_rows in sorted(partition_stats):
        offsets += [0] * (partition_id - len(offsets)) + [preceding_rows - min_row_id]
        preceding_rows += n_rows
    row_number = (
        F.col("_serial") + F.lit(offsets).cast("array<bigint>")[F.col("_range")]
    )
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def find_gaps(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Find adjacent rows in each group whose integer positions differ by more than 1.

    Positions must be unique within a group. The result contains the keys and the two rows as
    ``before`` and ``after`` structs. Gaps between blocks are detected from block boundaries alone,
    so only rows in blocks with an internal gap are shuffled.
    """
    fields = [name for name in df.columns if name not in keys]
    df = df.withColumn("_block", F.shiftright(position_col, _BLOCK_BITS))
    blocks = materialize(
        df.groupBy(*keys, "_block").agg(
            F.struct(
                *(F.min_by(name, position_col).alias(name) for name in fields)
            ).alias("first"),
            F.struct(
                *(F.max_by(name, position_col).alias(name) for name in fields)
            ).alias("last"),
            (F.max(position_col) - F.min(position_col) >= F.count("*")).alias(
                "has_hole"
            ),
        )
    )
    start = F.col("first")[position_col]

    def find_gaps_between(
        ranges: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        window = Window.partitionBy(*keys, *partition_cols).orderBy(start)
        adjacent = ranges.select(
            *keys,
            F.lag("last").over(window).alias("before"),
            F.col("first").alias("after")
        )
        return adjacent.filter(
            F.col("before")[position_col] + 1 < F.col("after")[position_col]
        )

    gap_candidates = df.join(blocks.filter("has_hole"), [*keys, "_block"], "left_semi")
    row = F.struct(*fields)
    gaps = [
        find_gaps_between(
            gap_candidates.withColumns({"first": row, "last": row}), "_block"
        )
    ]
    ranges = blocks
    for bits in _RANGE_BITS:
        parent_range_id = F.shiftright(start, bits)
        gaps.append(find_gaps_between(ranges, parent_range_id))
        ranges = ranges.groupBy(*keys, parent_range_id).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    gaps.append(find_gaps_between(ranges))
    return reduce(DataFrame.unionByName, gaps)
