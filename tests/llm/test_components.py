"""Tests for connected components and the salted join."""

import random
from itertools import pairwise

from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.llm.corpora import connected_components
from tests.rows import create_df
from tonewire.llm.components import smallest_reachable
from tonewire.llm.frames import salted_join


def test_finds_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(-40, 0)),
        *pairwise(rng.sample(range(100), 100)),
        *((leaf, 299) for leaf in range(100, 299)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(150)),
        (1_000, 1_000),
    ]
    expected = connected_components(range(-40, 1_001), edges)
    result = smallest_reachable(
        create_df(spark, "a bigint, b bigint", [*edges, *edges[:9], (None, 7)])
    )
    assert collect_sorted_rows(result) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(3_000).withColumn(
        "key", F.greatest(F.col("id") - 2_990, F.lit(0))
    )
    lookup_df = session.range(5).selectExpr("id AS key", "10 * id AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
    assert collect_sorted_rows(joined_df, "value") == [
        *[(None,)] * 5,
        *[(0,)] * 2_991,
        (10,),
        (20,),
        (30,),
        (40,),
    ]
    assert (
        max(
            collect_sorted_values(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        < 1_500
    )
