"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the quality labels and the benchmark. It returns the retained documents with the same schema.
To write the result, run ``python corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.llm.decontamination import flag_contaminated
from tonewire.llm.jaccard_join import drop_near_duplicates
from tonewire.llm.line_dedup import remove_boilerplate
from tonewire.llm.mixing import mix_to_targets, with_tokens_and_topic
from tonewire.llm.queries import (
    MIN_QUALITY,
    MIXTURE,
    MIXTURE_SHARE,
    fit_and_score_quality,
)
from tonewire.llm.tables import read_corpus_table, read_documents
from tonewire.session import start_session
from tonewire.sources.storage import Scratch

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier scores below 0.3.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    scored_df = fit_and_score_quality(docs.select(COLUMNS), sf_dir)
    return scored_df.filter(F.col("score") >= MIN_QUALITY).select(COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in five or more sources, and drop documents left blank as a result.

    The first occurrence of each line is kept, so a widely copied article is not lost entirely.
    ``n_chars`` is recomputed for modified text. Other documents are unchanged, even blank ones.
    """
    cleaned_df = remove_boilerplate(docs.select(COLUMNS), keep_first=True)
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Documents with no words or a null ID are never clustered. Identical rows are deduplicated.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents without text are kept."""
    flagged_df = flag_contaminated(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select(COLUMNS)


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions.

    A null source or language is its own category. Documents are sampled without replacement.
    """
    mixed_df = mix_to_targets(
        with_tokens_and_topic(docs.select(COLUMNS)), MIXTURE, MIXTURE_SHARE
    )
    return mixed_df.filter("sampled").select(COLUMNS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", draw_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the session's shared directory, so losing an
    executor never recomputes a completed stage. The previous stage's output is then deleted.
    """
    docs = read_documents(spark, sf_dir)
    scratch = Scratch(spark)
    for _, stage in STAGES:
        with scratch:
            scratch = Scratch(spark)
            docs = scratch.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean, deduplicate and mix a corpus.")
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the documents that remain")
    args = parser.parse_args()
    run(start_session("corpus pipeline", {}), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
