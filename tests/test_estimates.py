"""Tests that approximate and random sampling queries stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows, run_sql
from tonewire.operators import delivery, labelled, trends
from tonewire.plans.expected_sql import load_expected_sql
from tonewire.plans.message_log import approx_arrival_delay
from tonewire.plans.training_data import train_test_split
from tonewire.plans.trends import approx_confidence_quantiles, approx_distinct_headlines


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(tables, sql):
    return sorted(tuple(row.values()) for row in run_sql(tables, sql).to_pylist())


def assert_quantiles(values, estimates, probabilities, rank_error):
    values = sorted(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) / len(values) <= probability + rank_error
        assert bisect_right(values, estimate) / len(values) >= probability - rank_error


def test_arrival_delay_quantiles_are_within_rank_error(spark, tables):
    columns = "source, list(epoch_ms(appended_at) - ingested_at)"
    groups = query_exact_rows(
        tables,
        f"SELECT {columns} FROM ({load_expected_sql('valid_news')}) GROUP BY ALL",
    )
    estimated = collect_sorted_rows(approx_arrival_delay(spark, tables))
    for row, (source, values) in zip(estimated, groups, strict=True):
        assert row[:2] == (source, len(values))
        assert_quantiles(values, row[2:], [0.5, 0.95, 0.99], 0.002)


def test_confidence_quantiles_are_within_rank_error(spark, tables):
    columns = "epoch_ms(ingested_at)::DATE, sentiment, list(confidence)"
    groups = query_exact_rows(
        tables, f"SELECT {columns} FROM sentiment_results GROUP BY ALL"
    )
    estimated = collect_sorted_rows(approx_confidence_quantiles(spark, tables))
    for row, (day, sentiment, values) in zip(estimated, groups, strict=True):
        assert row[:3] == (day, sentiment, len(values))
        assert_quantiles(values, row[3:], [0.05, 0.5, 0.95], 0.01)


def test_distinct_headline_counts_are_within_tolerance(spark, tables):
    columns = "source, count(*), count(DISTINCT headline)"
    groups = query_exact_rows(
        tables, f"SELECT {columns} FROM sentiment_results GROUP BY ALL"
    )
    estimated = collect_sorted_rows(approx_distinct_headlines(spark, tables))
    assert estimated == [
        (*group[:2], pytest.approx(group[2], rel=0.05, abs=2)) for group in groups
    ]


def test_estimates_are_accurate_when_source_spans_many_partitions(spark):
    row_count = 300_000
    df = spark.range(row_count, numPartitions=24).select(
        F.lit("Busy").alias("source"),
        (F.col("id") % 100_000).cast("string").alias("headline"),
        F.timestamp_millis("id").alias("appended_at"),
        F.lit(0).alias("ingested_at"),
    )
    distinct_count = trends.estimate_distinct_headlines(df).first().distinct_headlines
    assert distinct_count == pytest.approx(100_000, rel=0.05)
    delays = delivery.estimate_delay_quantiles(df).first()
    assert_quantiles(range(row_count), delays[2:], [0.5, 0.95, 0.99], 0.002)


def test_split_holds_out_about_20_percent_of_each_subset(spark, tables):
    rows = collect_sorted_rows(train_test_split(spark, tables))
    examples = query_exact_rows(
        tables, f"SELECT sentence_id, label FROM ({load_expected_sql('examples')})"
    )
    assert [row[:2] for row in rows] == examples

    by_label = (
        [row for row in rows if row[1] == label] for label in {row[1] for row in rows}
    )
    for subset in (rows, rows[: len(rows) // 2], *by_label):
        split_names = [row[2] for row in subset]
        assert set(split_names) <= {"train", "test"}
        assert (
            abs(split_names.count("test") - len(subset) / 5)
            <= 2 * math.sqrt(len(subset)) + 1
        )


def test_splits_and_folds_depend_on_the_seed_but_not_on_partitioning(spark):
    def collect_assignments(df, seed):
        split = labelled.split_name(["id"], seed)
        fold = labelled.assign_fold(["id"], 3, seed)
        return collect_sorted_rows(df.select("id", split, fold))

    ids_df = spark.range(500)
    assert (
        collect_assignments(ids_df.coalesce(1), 42)
        == collect_assignments(ids_df.repartition(7), 42)
        != collect_assignments(ids_df, 43)
    )
