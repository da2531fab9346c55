"""Tests for reading labelled CSV files, using synthetic data."""

import pytest

from tests.comparison import collect_sorted_rows
from tonewire.operators.labelled import (
    parse_csv_examples,
    parse_csv_sentences,
    infer_csv_layout,
)
from tonewire.sources.csv_files import read_csv_lines


def write_and_read_csv_lines(spark, tmp_path, *contents):
    for file_index, content in enumerate(contents):
        (tmp_path / f"{file_index}.csv").write_bytes(content.encode())
    return read_csv_lines(spark, str(tmp_path))


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    line_counts = (1_500, 3, 400)
    contents = ("\r\n".join(map(str, range(1, count + 1))) for count in line_counts)
    lines_df = write_and_read_csv_lines(session, tmp_path, *contents)
    expected = sorted((n, str(n)) for count in line_counts for n in range(1, count + 1))
    assert collect_sorted_rows(lines_df, "line_no", "raw_line") == expected


def test_resolves_columns_by_header_name(spark, tmp_path):
    content = (
        '\ufeffid,"Sentiment",sentence\n1,positive,"Café ""Sol"", up"\n2,,No label\n'
    )
    lines_df = write_and_read_csv_lines(spark, tmp_path, content)
    layout = infer_csv_layout(lines_df)
    assert collect_sorted_rows(
        parse_csv_examples(lines_df, layout), "text", "label"
    ) == [('Café "Sol", up', "positive")]
    assert parse_csv_sentences(lines_df, layout).count() == 2


def test_missing_label_column_yields_sentences_with_null_labels(spark, tmp_path):
    lines_df = write_and_read_csv_lines(spark, tmp_path, "Sentence,Date\n0071,Monday\n")
    layout = infer_csv_layout(lines_df)
    assert collect_sorted_rows(
        parse_csv_sentences(lines_df, layout), "text", "label"
    ) == [("0071", None)]


@pytest.mark.parametrize(
    ("contents", "message"),
    [
        (["neutral,Board meets\n"], "no column Sentence"),
        (["Sentence,Sentiment\n", "Sentiment,Sentence\n"], "different places"),
    ],
)
def test_rejects_missing_or_inconsistent_headers(spark, tmp_path, contents, message):
    with pytest.raises(ValueError, match=message):
        infer_csv_layout(write_and_read_csv_lines(spark, tmp_path, *contents))
