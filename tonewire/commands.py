"""CLI commands that run the jobs of a deployment."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tonewire.deployment import Deployment
from tonewire.functions.sentiment import SENTIMENTS
from tonewire.jobs import models
from tonewire.jobs import results as upkeep
from tonewire.jobs.articles import article_table, merge_polls
from tonewire.jobs.dashboard import ALL_TIME, last_hour, refresh_panels
from tonewire.jobs.load_test import run_load_test
from tonewire.ml_pipeline import english_stop_words, fit_pipeline
from tonewire.operators import dashboard as charts
from tonewire.operators.labelled import (
    check_csv_files,
    parse_csv_sentences,
    infer_csv_layout,
)
from tonewire.plans.registry import discover_queries
from tonewire.schemas import NEWS_SCHEMA, REJECTED_MESSAGES_SCHEMA
from tonewire.sources.batch_table import BatchTable
from tonewire.sources.feed_polls import poll_feed
from tonewire.sources.message_log import FolderLog, start_from_latest_offsets
from tonewire.sources.model_store import ModelStore
from tonewire.sources.partitioned import write_days
from tonewire.sources.storage import Folder, create_scratch_folder
from tonewire.streaming.closed_minutes import MinuteCounter
from tonewire.streaming.dedup import resend_filter_job
from tonewire.streaming.ingest import NEW_ARTICLES_SCHEMA, ingest_job, new_articles_job
from tonewire.streaming.panels import PanelTables
from tonewire.streaming.replay import ReplayDataset, Replay
from tonewire.streaming.runner import StreamJob, monitor_queries
from tonewire.streaming.scorer import (
    quarantine_job,
    rollover_scoring_job,
    serving_scoring_job,
)

_MAX_DISPLAY_ROWS = 100
_MAX_DISPLAY_CHARS = 80
# Exclude the file path so that moving the files does not change the train/test split.
_SPLIT_KEYS = ("line_no", "text")


def check_csv(deployment: Deployment) -> None:
    """Validate the labelled CSV files, listing bad headers and the most invalid records first."""
    files_df = check_csv_files(deployment.csv_lines())
    sorted_df = files_df.orderBy(
        "header_ok", files_df["usable"] - files_df["records"], "file_id"
    )
    sorted_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def train(deployment: Deployment) -> None:
    """Train on the labelled CSV files, report holdout metrics and save the model."""
    store = deployment.model_store()
    options = deployment.settings.training
    report_df = models.train(
        deployment.examples(), _SPLIT_KEYS, english_stop_words(), store, options
    )
    report_df.show(_MAX_DISPLAY_ROWS, _MAX_DISPLAY_CHARS)


def tune(deployment: Deployment) -> None:
    """Tune the feature size and regularization by cross-validation, and save the best model."""
    store = deployment.model_store()
    options = deployment.settings.training
    report_df = models.tune(
        deployment.examples(), _SPLIT_KEYS, english_stop_words(), store, options
    )
    report_df.show(_MAX_DISPLAY_ROWS)


def retrain(deployment: Deployment, test_csv: str) -> None:
    """Train a candidate and promote it only if it outperforms the saved model on test CSV files."""
    store = deployment.model_store()
    options = deployment.settings.training
    models.retrain(
        deployment.examples(), deployment.examples(test_csv), store, options
    ).show()


def train_pipeline(deployment: Deployment, output: str) -> None:
    """Train on all labelled CSV records and save the model as a Spark ML pipeline.

    Each run adds a version to ``output`` that supersedes the earlier ones, and prints its path.
    """
    options = deployment.settings.training
    pipeline = fit_pipeline(deployment.examples(), english_stop_words(), options)
    print(ModelStore(deployment.folder(output)).save_pipeline(pipeline).path)


def poll(deployment: Deployment, once: bool = False) -> None:
    """Poll the news feed at the configured interval and write responses to the landing folder."""
    landing_folder = deployment.folder(deployment.paths.responses)
    poll_feed(deployment.settings.feed, landing_folder, polls=1 if once else None)


def ingest(deployment: Deployment, once: bool = False) -> None:
    """Publish articles from landed responses to the message log, once per poller session."""
    _run_streaming_jobs(
        deployment, [ingest_job(deployment.polls(), deployment.message_log())], once
    )


def track_articles(deployment: Deployment, once: bool = False) -> None:
    """Maintain tables of each article's first and latest versions across all sessions."""
    polls_df = deployment.polls()
    folder = deployment.folder(deployment.paths.articles)
    first_version_job = new_articles_job(
        polls_df, BatchTable(folder / "first", NEW_ARTICLES_SCHEMA)
    )
    latest_version_job = StreamJob(
        "versions", polls_df, partial(merge_polls, article_table(folder / "latest"))
    )
    _run_streaming_jobs(deployment, [first_version_job, latest_version_job], once)


def replay(deployment: Deployment, cycles: int | None = None) -> None:
    """Publish the shuffled CSV sentences to the message log in a loop at the configured rate."""
    checkpoints = deployment.checkpoints()
    dataset_folder = checkpoints / "playlist"
    dataset = (
        ReplayDataset.load(dataset_folder)
        if dataset_folder.exists()
        else _create_shuffled_playlist(deployment, dataset_folder)
    )
    rate = deployment.settings.replay_rate
    Replay(dataset, deployment.message_log(), rate, cycles).run(checkpoints)


def load_test(deployment: Deployment) -> None:
    """Replay the CSV sentences once through an isolated log and scorer, and report latency."""
    folder = create_scratch_folder(deployment.spark, "load-test")
    settings = deployment.settings
    dataset = _create_shuffled_playlist(deployment, folder / "playlist")
    model = deployment.model_store().load()
    run_load_test(
        dataset, model, folder, settings.replay_rate, settings.batch_interval_s
    ).show()


def score(
    deployment: Deployment,
    once: bool = False,
    latest: bool = False,
    by_log_time: bool = False,
) -> None:
    """Score the message log with the serving model and append to the result table.

    A newly saved model applies from the next micro-batch or, with ``by_log_time``, to messages
    appended after it was saved. A new scorer always starts from the latest offsets of a topic;
    for a folder log it does so only if ``latest`` is set.
    """
    log = deployment.message_log()
    store = deployment.model_store()
    messages_df = log.stream()
    start_offsets_folder = deployment.checkpoints() / "scorer-start"
    if isinstance(log, FolderLog) and (latest or start_offsets_folder.exists()):
        if (
            not start_offsets_folder.exists()
            and (deployment.checkpoints() / "scorer").exists()
        ):
            raise ValueError(
                "the scorer has run before, and would skip what it has not scored yet"
            )
        messages_df = start_from_latest_offsets(
            messages_df, log.read(), start_offsets_folder
        )
    results_table = deployment.results(to_append=True)
    if by_log_time:
        if not store.catalog().with_weights():
            raise ValueError(
                f"{store.folder.path} does not tell when its models were saved"
            )
        jobs = [rollover_scoring_job(messages_df, store.catalog, results_table)]
    else:
        jobs = [serving_scoring_job(messages_df, store, results_table)]
    if deployment.paths.quarantine:
        quarantine_table = BatchTable(
            deployment.folder(deployment.paths.quarantine), REJECTED_MESSAGES_SCHEMA
        )
        jobs.append(quarantine_job(messages_df, quarantine_table))
    _run_streaming_jobs(deployment, jobs, once)


def drop_resends(deployment: Deployment, once: bool = False) -> None:
    """Write the log's valid messages to a table, dropping duplicates resent within an hour."""
    sink = BatchTable(deployment.folder(deployment.paths.originals), NEWS_SCHEMA)
    messages_df = deployment.message_log().stream()
    max_lag = deployment.settings.max_partition_lag
    _run_streaming_jobs(
        deployment, [resend_filter_job(messages_df, sink, max_lag)], once
    )


def close_minutes(deployment: Deployment, once: bool = False) -> None:
    """Emit per-minute message counts an hour after each window ends; store late data separately."""
    counter = MinuteCounter(deployment.folder(deployment.paths.minutes))
    _run_streaming_jobs(
        deployment, [counter.job(deployment.message_log().stream())], once
    )


def panels(deployment: Deployment, once: bool = False) -> None:
    """Incrementally update the dashboard tables and the scorer's load metrics."""
    if deployment.settings.compaction.every_batches:
        raise ValueError(
            "panels follow the files that compaction removes; use dashboard --watch"
        )
    folder = deployment.folder(deployment.paths.panels)
    results_df = deployment.result_files().stream()
    messages_df = deployment.message_log().stream()
    _run_streaming_jobs(
        deployment, PanelTables(folder).jobs(results_df, messages_df), once
    )


def show_panels(deployment: Deployment) -> None:
    """Print the tables materialized by the panels command, without scanning the result table."""
    panel_tables = PanelTables(deployment.folder(deployment.paths.panels))
    for panel_df in (
        panel_tables.totals.read().orderBy("n_rows", ascending=False),
        panel_tables.timeline.read().orderBy("time", ascending=False),
        charts.get_latest_headlines(panel_tables.newest.read()),
        panel_tables.load.read().orderBy("interval_start", ascending=False),
    ):
        panel_df.show(_MAX_DISPLAY_ROWS, _MAX_DISPLAY_CHARS)


def dashboard(
    deployment: Deployment,
    since_ms: int | None = None,
    until_ms: int | None = None,
    all_time: bool = False,
    watch: bool = False,
) -> None:
    """Print the three panels for a time range (default: the hour ending at the latest result).

    With ``watch``, refresh them at the configured interval until the command is stopped.
    """
    has_explicit_range = all_time or (since_ms, until_ms) != ALL_TIME
    refresh_panels(
        deployment.results(),
        (lambda _: (since_ms, until_ms)) if has_explicit_range else last_hour,
        _print_panels,
        deployment.settings.refresh_interval_s,
        refreshes=None if watch else 1,
    )


def compact(deployment: Deployment) -> None:
    """Compact small files in the results folder and list superseded folders that can be deleted."""
    table = deployment.result_files()
    table.compact()
    for folder in table.replaced():
        print(folder.uri)


def list_replaced(deployment: Deployment) -> None:
    """List folders no longer referenced by any table. Each job deletes only those it wrote."""
    panel_tables = PanelTables(deployment.folder(deployment.paths.panels))
    tables = [
        *vars(panel_tables).values(),
        article_table(deployment.folder(deployment.paths.articles) / "latest"),
        MinuteCounter(deployment.folder(deployment.paths.minutes)).open,
        *([] if deployment.settings.database.url else [deployment.result_files()]),
    ]
    for table in tables:
        for folder in table.replaced():
            print(folder.uri)


def backfill(deployment: Deployment) -> None:
    """Score logged messages missing from the result table. Let the scorer catch up first."""
    model = deployment.model_store().load()
    upkeep.backfill(
        deployment.message_log().read(), model, deployment.results(to_append=True)
    )


def rescore(deployment: Deployment) -> None:
    """Overwrite all stored predictions using the saved model. Stop the scorer first."""
    table = deployment.result_files()
    upkeep.rescore(table.read(), deployment.model_store().load(), table)


def remove_copies(deployment: Deployment) -> None:
    """Deduplicate and rewrite the result table. Stop the scorer first."""
    table = deployment.result_files()
    upkeep.deduplicate_results(table.read(), table)


def republish(
    deployment: Deployment, since_ms: int | None = None, until_ms: int | None = None
) -> None:
    """Republish the stored headlines to the message log so that a scorer can reprocess them."""
    results_df = charts.filter_time_range(
        deployment.results().read(), since_ms, until_ms
    )
    upkeep.republish(results_df, deployment.message_log())


def export_days(deployment: Deployment, output: str) -> None:
    """Export the result table, partitioned by UTC day."""
    output_folder = deployment.folder(output)
    if output_folder.names():
        raise FileExistsError(f"{output} is not empty")
    write_days(deployment.results().read(), output_folder)


def query(
    deployment: Deployment, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a folder of Parquet tables."""
    result_df = discover_queries()[name](deployment.spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, _MAX_DISPLAY_CHARS)


def _run_streaming_jobs(
    deployment: Deployment, jobs: Sequence[StreamJob], once: bool
) -> None:
    options = deployment.stream_options(once)
    monitor_queries(*(job.start(options) for job in jobs))


def _create_shuffled_playlist(deployment: Deployment, folder: Folder) -> ReplayDataset:
    lines_df = deployment.csv_lines()
    return ReplayDataset.shuffle(
        parse_csv_sentences(lines_df, infer_csv_layout(lines_df)), folder
    )


def _print_panels(rows: DataFrame) -> None:
    """Print the sentiment distribution, per-minute timeline (newest first) and latest headlines."""
    for panel, ascending, columns in (
        ("distribution", True, SENTIMENTS),
        ("per_minute", False, ("time", *SENTIMENTS)),
        ("latest", True, ("time", "source", "headline", "sentiment", "confidence")),
    ):
        panel_df = rows.filter(rows["panel"] == panel).orderBy(
            "row_no", ascending=ascending
        )
        panel_df.select(*columns).show(_MAX_DISPLAY_ROWS, _MAX_DISPLAY_CHARS)
