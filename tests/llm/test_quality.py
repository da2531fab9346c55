"""Test the compression classifier's held-out accuracy, calibration and edge cases.

The low-quality text is synthetic.
"""

import zlib
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, prose
from tests.rows import create_df
from tonewire.llm import quality
from tonewire.llm.quality import fit_quality_model, score_quality
from tonewire.llm.queries import quality_scores
from tonewire.llm.tables import read_corpus_table


def junk(seed, count):
    return prose(seed, count).upper().replace(" ", "!!$ ")


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def examples(spark):
    texts = [(n, (prose if n % 3 else junk)(n, 150)) for n in range(120)]
    return create_documents_df(spark, texts), labels(
        spark, [(n, int(n % 3 > 0)) for n in range(120)]
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores_df = quality_scores(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    rows = collect_sorted_rows(scores_df)
    true_labels = dict(collect_sorted_rows(labels_df, "doc_id", "quality"))
    assert all(row[1] == (zlib.crc32(b"%d" % row[0]) % 5 == 0) for row in rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )
    held_out = [
        (true_labels[row[0]], *row[2:])
        for row in rows
        if row[1] and row[0] in true_labels
    ]
    assert fmean(label == predicted for label, _, predicted in held_out) >= 0.95
    assert fmean((label - score) ** 2 for label, score, _ in held_out) <= 0.04

    is_held_out = F.col("doc_id").isin([row[0] for row in rows if row[1]])
    flipped_labels_df = labels_df.withColumn(
        "quality", labels_df["quality"].bitwiseXOR(is_held_out.cast("int"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    documents_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(quality_scores(spark, str(tmp_path))) == rows


def test_handles_edge_cases_and_scores_full_text(spark, examples):
    edge_case_labels_df = labels(
        spark, [(None, 1), (0, None), (1, 7), (2, 1), (500, 0), (501, 1)]
    )
    edge_case_documents_df = create_documents_df(
        spark, [(None, "no id"), (2, prose(2, 150)), (500, None)]
    )
    model = fit_quality_model(
        examples[0].union(edge_case_documents_df),
        examples[1].union(edge_case_labels_df),
    )
    good_text = prose("new", 400)
    bad_text = junk("new", 400)
    long_texts = (
        f"{good_text} {junk('rest', 60_000)}",
        f"{bad_text} {prose('rest', 60_000)}",
    )
    texts = [None, "", good_text, good_text, bad_text, *long_texts]
    scored_df = score_quality(
        corpora.with_clashing_columns(create_documents_df(spark, enumerate(texts))),
        model,
    )
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert 0 <= scores[0] == scores[1] <= 1 and scores[2] == scores[3]
    assert [round(score) for score in scores[3:]] == [1, 0, 0, 1]
    corpora.assert_keeps_other_columns(scored_df, "score")
    assert score_quality(create_documents_df(spark, []), model).isEmpty()


def test_sample_respects_row_and_byte_limits(examples):
    assert (
        quality._sample_labelled_examples(
            *examples, max_rows=30, max_bytes=10**9
        ).count()
        == 30
    )
    texts = collect_sorted_values(
        quality._sample_labelled_examples(*examples, max_rows=99, max_bytes=20_000),
        "text",
    )
    assert 18_000 < sum(map(len, texts)) <= 20_000


@pytest.mark.parametrize(("given", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_score_is_constant_with_fewer_than_two_classes(spark, examples, given, score):
    model = fit_quality_model(examples[0], labels(spark, given))
    assert (
        collect_sorted_values(score_quality(examples[0], model), "score")
        == [pytest.approx(score)] * 120
    )


def test_fits_with_one_minimal_example_per_class(spark):
    documents_df = create_documents_df(spark, [(0, None), (1, "a")])
    model = fit_quality_model(documents_df, labels(spark, [(0, 0), (1, 1)]))
    assert all(
        0 <= score <= 1
        for score in collect_sorted_values(score_quality(documents_df, model), "score")
    )
