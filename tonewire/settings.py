"""Job settings, in increasing precedence: defaults, a TOML file, environment variables."""

import os
import tomllib
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any, TypeVar

Section = TypeVar("Section")

ENVIRONMENT_PREFIX = "TONEWIRE"
SETTINGS_FILE_VARIABLE = f"{ENVIRONMENT_PREFIX}_SETTINGS"

DEFAULT_BUCKETS = 10_000
DEFAULT_MIN_DOC_FREQ = 2
DEFAULT_INTERVAL_S = 10.0
DEFAULT_REPLAY_RATE = 10

# Conventional environment variables that are also accepted without the prefix.
_ENVIRONMENT_ALIASES = (
    "DATABASE_URL",
    "DATABASE_USER",
    "DATABASE_PASSWORD",
    "DATABASE_TABLE",
)


@dataclass(frozen=True)
class Paths:
    """Directory paths. On a cluster, all must be on storage accessible to every executor.

    If ``checkpoints`` is unset, streams checkpoint under ``spark.checkpoint.dir``.
    If ``quarantine`` is unset, invalid messages are counted but not stored.
    """

    csv: str = "data/labelled"
    model: str = "data/model"
    responses: str = "data/responses"
    log: str = "data/log"
    results: str = "data/results"
    panels: str = "data/panels"
    articles: str = "data/articles"
    minutes: str = "data/minutes"
    originals: str = "data/originals"
    quarantine: str | None = None
    checkpoints: str | None = None


@dataclass(frozen=True)
class KafkaSettings:
    """Kafka settings. If ``servers`` is set, the topic replaces the file-based message log.

    ``options`` are passed to Spark's Kafka connector and override the defaults, for example
    ``startingOffsets``, ``maxOffsetsPerTrigger`` or the ``kafka.*`` security settings.
    """

    servers: str | None = None
    topic: str = "news-headlines"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC settings. If ``url`` is set, results go to ``table`` instead of the results directory.

    ``time_column`` is the database column for ``ingested_at``. If ``exactly_once`` is disabled,
    inserts bypass the staging table, so a failure may produce duplicate rows.
    """

    url: str | None = field(default=None, repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    table: str = "sentiment_results"
    time_column: str = "ingested_at"
    jdbc_class: str | None = None
    connections: int = 8
    rows_per_insert: int = 5_000
    exactly_once: bool = True


@dataclass(frozen=True)
class CompactionSettings:
    """Small-file compaction of results. The scorer runs it every ``every_batches`` (0 disables)."""

    target_file_mb: float = 128.0
    every_batches: int = 0


@dataclass(frozen=True)
class FeedSettings:
    """News feed settings. ``{token}`` in ``url`` is a placeholder for ``token``.

    Articles are published once per poller session. With a non-zero ``session_id``, every poller run
    resumes that session, so a restart does not republish articles.
    """

    url: str | None = None
    token: str = field(default="", repr=False)
    interval_s: float = 60.0
    timeout_s: float = 30.0
    session_id: int = 0


@dataclass(frozen=True)
class TrainingOptions:
    """Hyperparameters. ``l2`` penalises the coefficients of the standardised features.

    Each iteration is a pass over the data. A higher ``tolerance`` stops training earlier.
    """

    n_buckets: int = DEFAULT_BUCKETS
    min_doc_freq: int = DEFAULT_MIN_DOC_FREQ
    l2: float = 0.01
    max_iterations: int = 100
    tolerance: float = 1e-6
    balance_classes: bool = True


@dataclass(frozen=True)
class Settings:
    """All settings. ``spark`` holds properties for the session, such as ``spark.master``.

    ``max_partition_lag`` is how far the reading of one partition of the log may fall behind that of
    the others before the filter for resent messages has forgotten what it needs.
    """

    paths: Paths = field(default_factory=Paths)
    kafka: KafkaSettings = field(default_factory=KafkaSettings)
    database: DatabaseSettings = field(default_factory=DatabaseSettings)
    compaction: CompactionSettings = field(default_factory=CompactionSettings)
    feed: FeedSettings = field(default_factory=FeedSettings)
    training: TrainingOptions = field(default_factory=TrainingOptions)
    spark: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_interval_s: float = DEFAULT_INTERVAL_S
    refresh_interval_s: float = DEFAULT_INTERVAL_S
    replay_rate: int = DEFAULT_REPLAY_RATE
    max_partition_lag: str = "1 hour"


def load_settings(
    file: str | None = None, environment: Mapping[str, str] = os.environ
) -> Settings:
    """Load ``file``, or the path in ``TONEWIRE_SETTINGS``, and apply environment overrides.

    For example, ``TONEWIRE_PATHS_MODEL`` overrides ``model`` in ``[paths]``.
    """
    file_config = {}
    if file := file or environment.get(SETTINGS_FILE_VARIABLE):
        with open(file, "rb") as stream:
            file_config = tomllib.load(stream)
    aliases = {
        f"{ENVIRONMENT_PREFIX}_{name}": environment[name]
        for name in _ENVIRONMENT_ALIASES
        if name in environment
    }
    return _apply_overrides(
        Settings(), file_config, {**aliases, **environment}, ENVIRONMENT_PREFIX
    )


def _apply_overrides(
    section: Section,
    file_config: Mapping[str, Any],
    environment: Mapping[str, str],
    prefix: str,
) -> Section:
    field_names = [setting.name for setting in fields(section)]
    if unknown_keys := sorted(set(file_config) - set(field_names)):
        raise ValueError(
            f"unknown settings {unknown_keys}; expected some of {field_names}"
        )
    overrides = {}
    for name in field_names:
        default = getattr(section, name)
        env_var = f"{prefix}_{name.upper()}"
        if is_dataclass(default):
            overrides[name] = _apply_overrides(
                default, file_config.get(name, {}), environment, env_var
            )
        elif env_var in environment or name in file_config:
            field_type = str if default is None else type(default)
            value = (
                _read(environment[env_var], field_type)
                if env_var in environment
                else file_config[name]
            )
            if type(value) is not field_type and (type(value), field_type) != (
                int,
                float,
            ):
                raise ValueError(
                    f"the setting {name} must be of type {field_type.__name__}"
                )
            overrides[name] = field_type(value)
    return replace(section, **overrides)


def _read(raw_value: str, field_type: type) -> Any:
    """Parse an environment variable's value. Non-string settings use TOML syntax."""
    if field_type is not str:
        with suppress(tomllib.TOMLDecodeError):
            return tomllib.loads(f"value = {raw_value}")["value"]
    return raw_value
