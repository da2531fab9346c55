"""Tests for the five pipeline stages, on a synthetic corpus with rows for each stage to remove."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import prose
from tests.rows import create_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = prose("footer", 8)
ITEM = prose("item", 30)
STORY = prose("story", 100)
CLEAN = {n: prose(n, 150) for n in range(200)}
LOW_QUALITY = {n: prose(n, 150).upper().replace(" ", "!!$ ") for n in range(200, 240)}
WITH_FOOTER = {n: f"{prose(n, 150)}\n{FOOTER}" for n in range(300, 310)}
WIDELY_DUPLICATED = dict.fromkeys(range(400, 406), STORY)
NEAR_DUPLICATES = {500: CLEAN[7], 501: f"{CLEAN[8]} again"}
CONTAMINATED = {600: f"{prose(600, 40_000)} {ITEM}"}
TEXTS = (
    CLEAN
    | LOW_QUALITY
    | WITH_FOOTER
    | WIDELY_DUPLICATED
    | NEAR_DUPLICATES
    | CONTAMINATED
)
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, prose("no id", 150), None, None, None),
    (700, "", "en", "site0", 0),
    *[(701, prose(701, 150), "en", "site0", 1)] * 2,
]


def write_data_dir(data_dir, documents, labels, benchmark_items):
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("labels", "doc_id bigint, quality int", labels),
        ("benchmark", "item_id bigint, text string", benchmark_items),
    ):
        pq.write_table(create_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Collect each stage's output, adding edge-case rows and clashing columns to every input."""
    rows = [
        (n, text, "en", f"site{n % 10 * (n > 100)}", len(text))
        for n, text in TEXTS.items()
    ]
    labels = [(n, int(n in CLEAN)) for n in range(100, 230)]
    data_dir = write_data_dir(
        tmp_path_factory.mktemp("corpus"), rows, labels, [(1, ITEM)]
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(
            create_arrow_table(DOCUMENTS_SCHEMA, rows + EDGE_CASE_ROWS)
        )
        result = stage(spark, corpora.with_clashing_columns(docs), data_dir)
        assert result.dtypes == docs.dtypes
        stage_outputs.append(collect_sorted_rows(result))
        rows = [row for row in stage_outputs[-1] if row[0] in TEXTS]
    return stage_outputs


def get_known_doc_ids(rows):
    return {row[0] for row in rows} & TEXTS.keys()


def test_quality_filter_drops_low_quality_documents(outputs):
    assert TEXTS.keys() - get_known_doc_ids(outputs[0]) == LOW_QUALITY.keys()


def test_line_dedup_keeps_only_first_boilerplate_occurrence(outputs):
    assert get_known_doc_ids(outputs[0]) - get_known_doc_ids(
        outputs[1]
    ) == WIDELY_DUPLICATED.keys() - {400}
    changed = {
        row[0]: row[1::3] for row in outputs[1] if row[1] != TEXTS.get(row[0], row[1])
    }
    assert changed == {n: (prose(n, 150), len(prose(n, 150))) for n in range(301, 310)}


def test_near_dedup_keeps_smallest_id_per_cluster(outputs):
    assert (
        get_known_doc_ids(outputs[1]) - get_known_doc_ids(outputs[2])
        == NEAR_DUPLICATES.keys()
    )
    assert [row for row in outputs[2] if row[0] not in TEXTS] == EDGE_CASE_ROWS[:-1]


def test_decontamination_drops_only_contaminated_documents(outputs):
    assert (
        get_known_doc_ids(outputs[2]) - get_known_doc_ids(outputs[3])
        == CONTAMINATED.keys()
    )
    assert [row for row in outputs[3] if row[0] not in TEXTS] == EDGE_CASE_ROWS


def test_mixing_downsamples_largest_source(outputs):
    before, after = ([row[3] for row in rows] for rows in outputs[3:])
    assert set(outputs[4]) < set(outputs[3])
    assert len(after) / len(before) == pytest.approx(0.5, abs=0.1)
    assert after.count("site0") / len(after) < 0.7 * before.count("site0") / len(before)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_dir(tmp_path, [], [], []))
    assert result.columns == corpus_pipeline.COLUMNS and result.isEmpty()
