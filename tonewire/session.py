"""SparkSession setup for the CLI. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_PROPERTIES = {
    # The time zone affects only how timestamps are displayed, not the results.
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each column expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(name: str, properties: Mapping[str, object]) -> SparkSession:
    """Get or create a session with ``DEFAULT_PROPERTIES``, overridden by ``properties``."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**DEFAULT_PROPERTIES, **properties}).getOrCreate()


def get_max_heap_bytes(spark: SparkSession) -> int:
    """Return the driver JVM's maximum heap size in bytes."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value within the ``with`` block.

    When blocks overlap across threads, only the one that changed the value restores it.
    """
    previous_value = spark.conf.get(name)
    if previous_value != value:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)
