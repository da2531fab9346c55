"""Parse, profile, validate and split labelled examples, and select new ones for labelling."""

import csv
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.bounds import collect_bounded
from tonewire.functions.binding import with_pushdown_barrier
from tonewire.functions.csv_fields import extract_csv_field
from tonewire.functions.epoch import utc_day
from tonewire.operators.joins import join_lookup_table
from tonewire.operators.ordering import number_rows, top_per_group
from tonewire.schemas import REPLAY_SOURCE

CSV_HEADER = "Sentence,Sentiment"
CSV_KEY = ("file_id", "line_no")
MIN_SENTENCE_LENGTH = 6
DEFAULT_SEED = 42
TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_HASH_RANGE = 1 << 32
_MAX_HEADERS = 1_000


class CsvLayout(NamedTuple):
    """Zero-based column indices of the sentence and label in a CSV record."""

    sentence: int = 0
    label: int = 1


def infer_csv_layout(lines: DataFrame) -> CsvLayout:
    """Infer the ``Sentence`` and ``Sentiment`` indices from the file headers, which must agree."""
    headers = lines.filter(F.col("line_no") == 1).select("raw_line").distinct()
    layouts = set()
    for (header,) in collect_bounded(headers, _MAX_HEADERS, "different CSV headers"):
        columns = next(csv.reader([header.removeprefix(_BYTE_ORDER_MARK).lower()]))
        if "sentence" not in columns:
            raise ValueError(f"the CSV header {header!r} has no column Sentence")
        # Replay-only files may omit labels; their label index points past the last column.
        layouts.add(
            CsvLayout(
                columns.index("sentence"), [*columns, "sentiment"].index("sentiment")
            )
        )
    if len(layouts) > 1:
        raise ValueError(
            "the CSV files have Sentence and Sentiment in different places"
        )
    return layouts.pop() if layouts else CsvLayout()


def parse_csv_sentences(lines: DataFrame, layout: CsvLayout = CsvLayout()) -> DataFrame:
    """Return ``(file_id, line_no, text, label)`` for records with a sentence, labelled or not."""
    records = _with_csv_fields(lines.filter(F.col("line_no") != 1), layout)
    return records.filter(F.col("text").isNotNull()).drop("raw_line")


def parse_csv_examples(lines: DataFrame, layout: CsvLayout = CsvLayout()) -> DataFrame:
    """Return ``(file_id, line_no, text, label)`` for records with both a sentence and a label."""
    return parse_csv_sentences(lines, layout).filter(F.col("label").isNotNull())


def check_csv_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count its usable, incomplete and too-short records."""
    is_record = F.col("line_no") != 1
    is_valid_header = ~is_record & F.col("raw_line").isin(
        CSV_HEADER, _BYTE_ORDER_MARK + CSV_HEADER
    )
    has_sentence = is_record & F.col("text").isNotNull()
    is_short = F.length("text") < MIN_SENTENCE_LENGTH
    return (
        _with_csv_fields(lines, CsvLayout())
        .groupBy("file_id")
        .agg(
            F.bool_or(is_valid_header).alias("header_ok"),
            F.count_if(is_record).alias("records"),
            F.count_if(is_record & F.col("text").isNull()).alias("no_sentence"),
            F.count_if(has_sentence & F.col("label").isNull()).alias("no_label"),
            F.count_if(has_sentence & F.col("label").isNotNull()).alias("usable"),
            F.count_if(has_sentence & is_short).alias("too_short"),
        )
    )


def profile_classes(examples: DataFrame) -> DataFrame:
    """Return each label's row count, index by descending frequency and balanced class weight."""
    counts = examples.groupBy("label").agg(F.count("*").alias("n_rows"))
    classes = number_rows(counts, [F.desc("n_rows"), "label"], "label_index")
    total_rows, n_labels = classes.agg(F.sum("n_rows"), F.count("*")).first()
    return classes.select(
        "label",
        "n_rows",
        F.col("label_index").cast("int"),
        (F.lit(total_rows) / (n_labels * F.col("n_rows"))).alias("weight"),
    )


def with_class_weights(examples: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``label_index`` and ``weight`` from a class profile; unknown labels get null and 1."""
    joined = join_lookup_table(
        examples, profile.select("label", "label_index", "weight"), "label"
    )
    return joined.withColumn("weight", F.coalesce("weight", F.lit(1.0)))


def find_label_conflicts(examples: DataFrame) -> DataFrame:
    """Return texts with conflicting labels and their most frequent label (null on a tie)."""
    votes = examples.groupBy("text", "label").agg(F.count("*").alias("votes"))
    # The min and max of the top-voted labels are equal only when there is no tie.
    min_top_label = F.min(F.struct((-F.col("votes")).alias("negated"), "label"))[
        "label"
    ]
    max_top_label = F.max(F.struct("votes", "label"))["label"]
    text_stats = votes.groupBy("text").agg(
        F.sum("votes").alias("n_rows"),
        F.count("*").alias("n_labels"),
        F.when(min_top_label == max_top_label, min_top_label).alias("commonest_label"),
        (F.max("votes") / F.sum("votes")).alias("agreement"),
    )
    return text_stats.filter("n_labels > 1")


def build_labelling_queue(
    results: DataFrame, examples: DataFrame, daily_limit: int
) -> DataFrame:
    """Select the lowest-confidence live headlines per UTC day, excluding those in ``examples``.

    Headlines are deduplicated and assigned to the day they were first ingested. Confidence ties
    are broken by descending frequency.
    """
    live_results = results.filter(F.col("source") != REPLAY_SOURCE)
    headlines = live_results.groupBy("headline").agg(
        utc_day(F.min("ingested_at")).alias("event_day"),
        F.min("confidence").alias("confidence"),
        F.count("*").alias("n_rows"),
    )
    labelled = examples.select(F.col("text").alias("headline")).distinct()
    unlabelled = headlines.join(labelled, "headline", "left_anti")
    order_by = ["confidence", F.desc("n_rows"), "headline"]
    queue = top_per_group(unlabelled, ["event_day"], order_by, daily_limit, "priority")
    return queue.select("event_day", "priority", "headline", "confidence", "n_rows")


def split_name(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Assign each row to ``train`` or ``test`` using a hash-based 80/20 split."""
    return F.when(_uniform_hash(keys, seed) < TEST_FRACTION, TEST).otherwise(TRAIN)


def assign_fold(keys: Sequence[str], n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each row a zero-based fold index, uniformly distributed over ``n_folds`` folds."""
    return F.floor(_uniform_hash(keys, seed) * n_folds).cast("int")


def _uniform_hash(keys: Sequence[str], seed: int) -> Column:
    """Hash the key columns to a uniform value in [0, 1), independent of partitioning or retries."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), _HASH_RANGE) / _HASH_RANGE


def _with_csv_fields(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    record = F.struct(
        extract_csv_field("raw_line", layout.sentence).alias("text"),
        extract_csv_field("raw_line", layout.label).alias("label"),
    )
    parsed = lines.select("*", with_pushdown_barrier(record).alias("record"))
    return parsed.select(*lines.columns, "record.*")
