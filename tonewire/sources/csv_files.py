"""Reader that loads labelled CSV files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonewire.sources.storage import materialize


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files at ``path`` as ``(file_id, line_no, raw_line)``; the ID is the file path.

    Large files are read in parallel splits. A line's number is its position within its split plus
    the line counts of all preceding splits, so only the per-split counts are shuffled.
    """
    lines_df = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("piece"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("raw_line"),
        )
    )
    splits_df = lines_df.groupBy("file_id", "piece").agg(
        F.count("*").alias("length"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("length").over(Window.partitionBy("file_id").orderBy("piece"))
    offsets_df = materialize(
        splits_df.select(
            "file_id", "piece", (last_line_no - F.col("last_serial")).alias("shift")
        )
    )
    return lines_df.join(offsets_df, ["file_id", "piece"]).select(
        "file_id", (F.col("serial") + F.col("shift")).alias("line_no"), "raw_line"
    )
