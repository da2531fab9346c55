"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_df

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioué"]
# Names of the operators' intermediate and output columns.
_CLASHING_NAMES = (
    "document key found salt batch words hashes size start col pos place line site cell tokens "
    "features grams probability score host rule matches removed_lines pii_kinds part node vector"
).split()


def generate_words(seed: object, count: int) -> list[str]:
    """Generate ``count`` synthetic words, varied enough that texts share no phrase by chance."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int) -> str:
    return " ".join(generate_words(seed, count))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    names = [*_CLASHING_NAMES, "a.b"]
    return rows.select(
        "*", *(F.lit("mine").alias(n) for n in names if n not in rows.columns)
    )


def assert_keeps_other_columns(result: DataFrame, *added_cols: str) -> None:
    passthrough_cols = [
        f"`{name}`" for name in (*_CLASHING_NAMES, "a.b") if name not in added_cols
    ]
    assert set(result.select(passthrough_cols).first()) == {"mine"}
    assert len(result.columns) == len(set(result.columns))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    adjacency, roots = defaultdict(set), {}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    for root in sorted(nodes):
        frontier = {root} - roots.keys()
        while frontier:
            roots.update(dict.fromkeys(frontier, root))
            frontier = set().union(*map(adjacency.__getitem__, frontier)) - roots.keys()
    return roots


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
