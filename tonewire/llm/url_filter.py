"""Allowing or blocking pages by their URL: explicit rules first, then a trained classifier.

The classifier is a logistic regression on hashed character n-grams of host and path, so it also
judges hosts that no list names yet. Scoring is a projection: nothing is shuffled.
"""

import math
import string
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.llm.url_rules import Rule, match_list, match_table
from tonewire.operators.features import vector_sum

_NGRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlModel(NamedTuple):
    """The log odds of blocking: an intercept, and a weight for each bucket of n-grams."""

    intercept: float
    weights: DenseVector


ALLOW_ALL = UrlModel(-math.inf, DenseVector([0.0]))


def extract_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``; empty without a host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def fit_url_model(
    labelled: DataFrame,
    n_buckets: int = 1 << 16,
    penalty: float = 1e-3,
    max_iterations: int = 30,
) -> UrlModel:
    """Fit on all rows of ``labelled`` (``url``, boolean ``blocked``) whose label is not null.

    Without such rows the model allows everything. With one label only, it gives that to every URL.
    """
    url = F.col("url")
    label = F.col("blocked").cast("double").alias("label")
    examples = labelled.select(
        _char_ngrams(extract_host(url), extract_path(url)).alias("grams"), label
    ).dropna()
    if examples.isEmpty():
        return ALLOW_ALL
    regression = LogisticRegression(
        family="binomial",
        regParam=penalty,
        maxIter=max_iterations,
        standardization=False,
    )
    fitted = regression.fit(_hash_ngrams(examples, "grams", "features", n_buckets))
    # The fitted object refers to its session through its summary, so tasks cannot always take it.
    return UrlModel(fitted.intercept, DenseVector(fitted.coefficients.toArray()))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] | DataFrame = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` for each row's ``url``.

    The longest rule that fits decides; of equally long ones that with the longer host, and then
    ``block``. Without one, ``rule`` is null and the page is blocked if the model's probability
    reaches the ``threshold``. A null or malformed URL has an empty host and path and is scored like
    any other. URLs of any length are used whole, each row by itself. ``rules`` is a short list
    (:func:`match_list`), or a table of any size such as a blocklist (:func:`match_table`).
    """
    parsed = pages.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    match = match_table if isinstance(rules, DataFrame) else match_list
    predicted = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    scored = _with_block_score(match(parsed, rules), model)
    return scored.withColumn("verdict", F.coalesce("verdict", predicted))


def _char_ngrams(host: Column, path: Column) -> Column:
    """The character n-grams of both parts, with marks for their ends and for the part."""

    def tagged(tag: str, part: Column) -> Column:
        marked = F.concat(F.lit("^"), part, F.lit("$"))
        grams = (
            F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{{n}}}))"))
            for n in _NGRAM_LENGTHS
        )
        return F.transform(F.concat(*grams), lambda gram: F.concat(F.lit(tag), gram))

    return F.concat(tagged("h", host), tagged("p", path))


def _hash_ngrams(
    rows: DataFrame, grams: str, features: str, n_buckets: int
) -> DataFrame:
    hashing = HashingTF(
        inputCol=grams, outputCol=features, numFeatures=n_buckets, binary=True
    )
    return hashing.transform(rows)


def _with_block_score(parsed: DataFrame, model: UrlModel) -> DataFrame:
    grams, hashed, terms = (
        f"{name}_{uuid.uuid4().hex}" for name in ("grams", "hashed", "terms")
    )
    rows = parsed.withColumn(grams, _char_ngrams(F.col("host"), F.col("path")))
    weighing = ElementwiseProduct(
        scalingVec=model.weights, inputCol=hashed, outputCol=terms
    )
    rows = weighing.transform(_hash_ngrams(rows, grams, hashed, len(model.weights)))
    score = 1 / (1 + F.exp(-model.intercept - vector_sum(terms)))
    return rows.withColumn("block_score", score).drop(grams, hashed, terms)
