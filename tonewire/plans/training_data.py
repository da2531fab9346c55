"""Queries that prepare and validate the labelled data before training."""

from pyspark.sql import DataFrame, SparkSession

from tonewire.operators import labelled
from tonewire.plans.inputs import SENTENCE_KEY, examples
from tonewire.sources.tables import read_table, read_text_table

HEADLINES_TO_LABEL_PER_DAY = 20


def read_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the complete records in the labelled CSV files into text and label."""
    return labelled.parse_csv_examples(read_text_table(spark, data_dir, "training_csv"))


def read_replay_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV sentences as replay headlines; labels are not required."""
    sentences_df = labelled.parse_csv_sentences(
        read_text_table(spark, data_dir, "training_csv")
    )
    return sentences_df.drop("label").withColumnRenamed("text", "headline")


def validate_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header and count records that are incomplete or too short."""
    return labelled.check_csv_files(read_text_table(spark, data_dir, "training_csv"))


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, index and class weight of every label, including unexpected ones."""
    return labelled.profile_classes(examples(spark, data_dir, for_text_work=False))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sentences with conflicting labels that need resolving before training."""
    return labelled.find_label_conflicts(examples(spark, data_dir, for_text_work=False))


def headlines_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 20 lowest-confidence new headlines per day for annotation."""
    results_df = read_table(spark, data_dir, "sentiment_results")
    labelled_df = examples(spark, data_dir, for_text_work=False)
    return labelled.build_labelling_queue(
        results_df, labelled_df, HEADLINES_TO_LABEL_PER_DAY
    )


def weighted_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add label indexes and class weights computed from the CSV files to the labelled sentences."""
    profile_df = labelled.profile_classes(read_training_csv(spark, data_dir))
    weighted_df = labelled.with_class_weights(
        examples(spark, data_dir, for_text_work=False), profile_df
    )
    return weighted_df.select("sentence_id", "label", "label_index", "weight")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled sentences 80/20, deterministically across runs and clusters."""
    split_col = labelled.split_name(SENTENCE_KEY).alias("split_name")
    return examples(spark, data_dir, for_text_work=False).select(
        "sentence_id", "label", split_col
    )
