"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonewire.plans import (
    features,
    feed,
    message_log,
    model_quality,
    training,
    training_data,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    feed,
    message_log,
    training_data,
    features,
    training,
    model_quality,
    trends,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
