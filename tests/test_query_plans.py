"""Tests for the physical plan properties that the most expensive operations need to scale."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from tests.rows import create_arrow_table
from tonewire.operators import dashboard, feed, labelled
from tonewire.operators.messages import valid_news
from tonewire.operators.scoring import score
from tonewire.plans.inputs import load_latest_model
from tonewire.plans.registry import discover_queries
from tonewire.schemas import DOCUMENTS_SCHEMA
from tonewire.sources.tables import read_table, read_text_table


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def get_plan_operators(plan):
    """Return the physical plan's operator names, from the scans up to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def assert_decodes_and_tokenizes_once(plan):
    """Assert that the plan parses and tokenizes each message once.

    The only other from_json call is the tagged-text fallback, which well-typed messages skip.
    """
    assert (
        plan.count("from_json(StructField(headline")
        == plan.count("regexp_extract_all(")
        == 1
    )
    assert (
        plan.count("from_json(")
        == 1 + plan.count("from_json(StructField(|headline")
        == 2
    )


def test_scoring_parses_once_without_shuffle_join_or_python_udf(
    spark, odd_dir, plan_of
):
    news_df = valid_news(read_table(spark, odd_dir, "news_topic"))
    plan = plan_of(score(news_df, load_latest_model(spark, odd_dir)))
    assert_decodes_and_tokenizes_once(plan)
    assert not re.search("Exchange|Join|Python", " ".join(get_plan_operators(plan)))


def test_explain_predictions_tokenizes_once_and_selects_term_per_row(
    spark, odd_dir, plan_of
):
    plan = plan_of(discover_queries()["explain_predictions"](spark, odd_dir))
    assert plan.count("regexp_extract_all(") == plan.count("array_min(") == 1
    assert not re.search(
        "Exchange|Join|Sort|Python", " ".join(get_plan_operators(plan))
    )


def test_frequent_terms_are_broadcast_regardless_of_length(spark, odd_dir, plan_of):
    plan = plan_of(discover_queries()["top_document_terms"](spark, odd_dir))
    conditions = re.findall(r"^Condition.*doc_freq.*", plan, re.MULTILINE)
    assert conditions and not any(
        re.search(r"AND \(length\(term", condition) for condition in conditions
    )
    assert "BroadcastHashJoin" in get_plan_operators(plan) and "sha2(" in plan


def test_filters_do_not_reparse_polls_or_csv_lines(spark, odd_dir, plan_of):
    observations_df = feed.explode_observations(
        feed.decode_polls(read_table(spark, odd_dir, "feed_polls"))
    )
    examples_df = labelled.parse_csv_examples(
        read_table(spark, odd_dir, "training_csv")
    )
    for df in (observations_df, examples_df):
        conditions = re.findall("^Condition.*", plan_of(df), re.MULTILINE)
        assert conditions and not re.search(
            "json|regexp", " ".join(conditions), re.IGNORECASE
        )


@pytest.mark.parametrize(("group_rows", "spread"), [(40_000, True), (1_000, False)])
def test_repartitions_only_when_file_has_too_few_row_groups(
    spark, tmp_path, plan_of, monkeypatch, group_rows, spread
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    rng = random.Random(0)
    arrow_table = create_arrow_table(
        DOCUMENTS_SCHEMA, ((n, rng.randbytes(500).hex()) for n in range(20_000))
    )
    pq.write_table(
        arrow_table, tmp_path / "documents.parquet", row_group_size=group_rows
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 4)
    operators = get_plan_operators(
        plan_of(read_text_table(session, str(tmp_path), "documents"))
    )
    assert ("Exchange" in operators) == spread


def test_scan_uses_time_filter_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    results_df = dashboard.filter_time_range(
        read_table(spark, odd_dir, "sentiment_results"), 5, 9
    )
    plan = plan_of(dashboard.timeline(results_df))
    assert "GreaterThanOrEqual(ingested_at,5), LessThan(ingested_at,9)" in plan
    assert "ReadSchema: struct<sentiment:string,ingested_at:bigint>" in plan


def test_latest_results_are_limited_before_shuffle(spark, odd_dir, plan_of):
    results_df = read_table(spark, odd_dir, "sentiment_results")
    global_operators = get_plan_operators(
        plan_of(dashboard.get_latest_headlines(results_df))
    )
    assert (
        "TakeOrderedAndProject" in global_operators
        and "Exchange" not in global_operators
    )
    per_source_operators = get_plan_operators(
        plan_of(dashboard.get_latest_by_source(results_df))
    )
    assert per_source_operators.index("WindowGroupLimit") < per_source_operators.index(
        "Exchange"
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_terms_by_sentiment",
        "model_top_terms",
        "live_versus_replay",
        "rolling_net_sentiment",
        "one_vs_rest_auc",
    ],
)
def test_skewed_keys_are_aggregated_before_first_shuffle(spark, odd_dir, plan_of, name):
    operators = get_plan_operators(plan_of(discover_queries()[name](spark, odd_dir)))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert not re.search("Cartesian|NestedLoop|Python", " ".join(operators))
