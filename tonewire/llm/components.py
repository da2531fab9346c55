"""Connected components of an edge list, computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.llm.frames import salted_join
from tonewire.sources.storage import Scratch


def smallest_reachable(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node reachable from it.

    ``input_edges`` has the columns ``a`` and ``b``. Edge direction, duplicates, self-loops and null
    endpoints are ignored. Each iteration hooks every node to its smallest neighbour and shortcuts
    the paths (Liu and Tarjan, 2019), until the graph is a star forest. Iterations are checkpointed
    to shared storage, so losing an executor reruns only its own tasks. Each checkpoint is deleted
    once the next one is written.
    """
    spark = input_edges.sparkSession
    scratch = Scratch(spark)
    edges = scratch.store(_canonicalize_edges(input_edges))
    while not _is_star_forest(edges):
        with scratch:
            scratch = Scratch(spark)
            edges = scratch.store(_hook_and_shortcut(edges))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_inner = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low"))
    edges = salted_join(edges, parents.toDF("high", "high_parent"), "high", "low")
    edges = salted_join(edges, parents.toDF("low", "low_parent"), "low", "high", "left")
    is_hook = F.col("low") == F.col("high_parent")
    return _canonicalize_edges(
        edges.select(
            F.when(is_hook, F.col("high")).otherwise(F.col("high_parent")).alias("a"),
            F.coalesce("low_parent", "low").alias("b"),
        )
    )
