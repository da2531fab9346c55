"""Helpers that avoid re-evaluating an expensive expression referenced multiple times."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown. The result must be a top-level column.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    re-parse a JSON string for every predicate. Filters on generator output are not pushed down.
    """
    return F.explode(F.array(value))


def collection_literal(value: object, data_type: str) -> Column:
    """Build a literal from a list or dict, avoiding the JVM call ``lit`` makes per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
