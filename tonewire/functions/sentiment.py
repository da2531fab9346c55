"""Column expressions for aggregating, labelling and formatting sentiment."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewire.schemas import UNKNOWN

SENTIMENTS = ("positive", "negative", "neutral")


def sentiment_counts() -> list[Column]:
    """Return one aggregate per label, counting the rows whose ``sentiment`` matches it exactly."""
    return [
        F.count_if(F.col("sentiment") == label).alias(label) for label in SENTIMENTS
    ]


def net_sentiment() -> Column:
    """Return ``(positive - negative) / n_rows``, which ranges from -1 to 1."""
    return (F.col("positive") - F.col("negative")) / F.col("n_rows")


def prediction_to_label(labels: Column, prediction: Column) -> Column:
    """Map a predicted class index to its label, or to ``unknown`` if there is no match."""
    return F.coalesce(F.get(labels, prediction.try_cast("int")), F.lit(UNKNOWN))


def round_confidence(confidence: Column) -> Column:
    """Round to three decimal places, with ties away from zero.

    Spark rounds the decimal representation, so 0.6665 becomes 0.667.
    """
    return F.round(confidence, 3)


def format_confidence(confidence: Column) -> Column:
    """Format ``confidence`` as a percentage with one decimal place, such as ``66.7%``."""
    percent = (round_confidence(confidence) * 100).cast("decimal(4, 1)")
    return F.concat(percent.cast("string"), F.lit("%"))


def format_sentiment(sentiment: Column) -> Column:
    """Capitalize the three known sentiment labels and leave other values unchanged."""
    return F.when(sentiment.isin(*SENTIMENTS), F.initcap(sentiment)).otherwise(
        sentiment
    )
