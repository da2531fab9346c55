"""End-to-end CLI tests against a deployment in a temporary directory, using synthetic news."""

import csv

import pytest
from pyspark.ml import PipelineModel

from tests import brute_force
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.odd_tables import STOP_WORDS, generate_training_examples
from tests.rows import feed_response_body, create_df, item, news
from tonewire import cli, schemas
from tonewire.deployment import Deployment
from tonewire.jobs.articles import article_table
from tonewire.operators.labelled import split_name
from tonewire.plans.registry import discover_queries
from tonewire.settings import Paths, Settings, load_settings
from tonewire.sources.batch_table import BatchTable
from tonewire.sources.batches import Batch
from tonewire.sources.model_store import ModelStore
from tonewire.streaming.closed_minutes import MinuteCounter
from tonewire.streaming.ingest import NEW_ARTICLES_SCHEMA

MODEL = brute_force.build_model_from_word_weights(
    {"positive": 0, "negative": 0}, {"loss": [0, 1]}
)


@pytest.fixture
def deployment(spark, tmp_path, monkeypatch):
    """Create a deployment with a directory per path setting; checkpoints use the cluster config."""
    for name in vars(Paths()).keys() - {"checkpoints"}:
        monkeypatch.setenv(f"TONEWIRE_PATHS_{name.upper()}", str(tmp_path / name))
    monkeypatch.setenv("TONEWIRE_FEED_URL", (tmp_path / "feed.json").as_uri())
    monkeypatch.setenv("TONEWIRE_REPLAY_RATE", "1000")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(cli, "start_session", lambda *_: session)
    return Deployment(session, load_settings())


def run(*commands):
    for command in commands:
        cli.main(command.split())


def write_examples(directory):
    directory.mkdir()
    with open(directory / "labelled.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [("Sentence", "Sentiment"), *generate_training_examples(120, seed=7)]
        )


def publish(deployment, producer, *payloads):
    messages_df = create_df(deployment.spark, "value binary", zip(payloads))
    deployment.message_log().append(messages_df, Batch(producer))


def test_retrain_tune_and_train_pipeline_use_settings_file(
    deployment, tmp_path, folder, monkeypatch, capsys
):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("[training]\nmax_iterations = 5\nn_buckets = 512\n")
    # The CLI sets this variable; set it here first so monkeypatch removes it on teardown.
    monkeypatch.setenv("TONEWIRE_SETTINGS", "")
    write_examples(tmp_path / "csv")
    store = deployment.model_store()
    store.save(MODEL)

    run(f"--settings {settings_path} retrain {tmp_path / 'csv'}")
    assert store.load().n_buckets == 512
    run(f"--settings {settings_path} tune")
    assert store.load().n_buckets in (1_000, 10_000)
    run(f"--settings {settings_path} train-pipeline {tmp_path / 'pipeline'}")
    assert ModelStore(folder / "pipeline").load().n_buckets == 512
    monkeypatch.setenv("TONEWIRE_TRAINING_N_BUCKETS", "64")
    run(f"--settings {settings_path} train-pipeline {tmp_path / 'pipeline'}")
    assert ModelStore(folder / "pipeline").load().n_buckets == 64
    assert (
        PipelineModel.load(capsys.readouterr().out.split()[-1]).stages[-1].numFeatures
        == 64
    )


def test_writes_results_to_database(deployment, monkeypatch, capsys):
    monkeypatch.setenv("DATABASE_URL", "jdbc:derby:memory:command_line;create=true")
    deployment.model_store().save(MODEL)
    publish(deployment, "producer", news("Loss widened"))
    run("score --once", "backfill", "dashboard")
    assert capsys.readouterr().out.count("Loss widened") == 1
    with pytest.raises(ValueError, match="results go to a database"):
        run("rescore")


def test_backfills_deduplicates_rescores_and_republishes_results(deployment, folder):
    deployment.model_store().save(MODEL)
    publish(deployment, "before the outage", news("Loss"), news("Loss"), b"junk")
    run("score --once")
    publish(deployment, "during the outage", news("Profit"))
    run("backfill", "remove-copies")
    predictions = collect_sorted_rows(
        deployment.results().read(), "headline", "sentiment"
    )
    assert predictions == [("Loss", "negative"), ("Profit", "positive")]
    rejected_df = BatchTable(
        folder / "quarantine", schemas.REJECTED_MESSAGES_SCHEMA
    ).read()
    assert collect_sorted_rows(rejected_df, "value", "reason") == [
        (b"junk", "not_object")
    ]

    deployment.model_store().save(
        brute_force.build_model_from_word_weights({"neutral": 0}, {})
    )
    run("rescore")
    assert (
        collect_sorted_values(deployment.results().read(), "sentiment")
        == ["neutral"] * 2
    )

    run("republish")
    assert deployment.message_log().read().count() == 4 + 2


def test_scorer_starts_at_latest_offset_and_selects_model_by_log_time(
    deployment, capsys
):
    deployment.model_store().save(MODEL)
    publish(deployment, "before the scorer", news("Old loss"))
    run("score --once --latest")
    publish(deployment, "first model", news("Loss"))
    deployment.model_store().save(
        brute_force.build_model_from_word_weights({"neutral": 0}, {"loss": [1]})
    )
    run("score --once --by-log-time")
    publish(deployment, "second model", news("Loss"))
    run("score --once --by-log-time", "compact", "list-replaced")

    results_df = deployment.results().read()
    assert collect_sorted_rows(results_df, "headline", "sentiment") == [
        ("Loss", "negative"),
        ("Loss", "neutral"),
    ]
    assert len(results_df.inputFiles()) == 1 and capsys.readouterr().out == ""


def test_load_test_does_not_modify_live_tables(
    deployment, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv("TONEWIRE_BATCH_INTERVAL_S", "0.1")
    write_examples(tmp_path / "csv")
    deployment.model_store().save(MODEL)
    run("load-test")
    assert "| 120|   120|" in capsys.readouterr().out
    assert (
        deployment.message_log().read().isEmpty()
        and deployment.results().read().isEmpty()
    )


def test_rejects_relative_local_path_on_cluster(spark, monkeypatch):
    monkeypatch.setattr("tonewire.deployment.runs_in_one_process", lambda _: False)
    with pytest.raises(ValueError, match="data/model is on this machine only"):
        Deployment(spark, Settings()).model_store()


def test_populates_tables_derived_from_feed_and_log(deployment, tmp_path, folder):
    for headline in ("Loss", "Corrected: profit"):
        (tmp_path / "feed.json").write_text(feed_response_body(item(1, headline)))
        run("poll --once")
    publish(deployment, "producer", news("Loss"), news("Loss"))
    run("track-articles --once", "drop-resends --once", "close-minutes --once")

    first_seen_table = BatchTable(folder / "articles" / "first", NEW_ARTICLES_SCHEMA)
    assert collect_sorted_values(first_seen_table.read(), "headline") == ["Loss"]
    latest_table = article_table(folder / "articles" / "latest")
    assert collect_sorted_values(latest_table.read(), "headline") == [
        "Corrected: profit"
    ]
    assert BatchTable(folder / "originals", schemas.NEWS_SCHEMA).read().count() == 1
    assert MinuteCounter(folder / "minutes").late.read().count() == 2


def test_saves_named_query_output(deployment, odd_dir, tmp_path):
    output_path = str(tmp_path / "shares")
    run(f"query sentiment_share {odd_dir} --output {output_path}")
    assert deployment.spark.read.parquet(output_path).count() == 3


def test_lists_all_queries_with_descriptions(capsys):
    run("list-queries")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())


def test_deployments_with_different_logs_do_not_share_checkpoints(spark):
    first, second = (
        Deployment(spark, Settings(Paths(log=log))).checkpoints() for log in "ab"
    )
    assert first.path != second.path
    assert first.path.startswith(spark.conf.get("spark.checkpoint.dir"))
