"""Sample a corpus to match target token distributions for source, language and topic jointly.

Token counts are aggregated per cell, a combination of one value from each target column. Iterative
proportional fitting (raking) then scales the cells' sampling rates to match each column's targets
in turn, until convergence. The cells stay in a DataFrame because a web corpus has millions of
sources. Documents are only aggregated and joined to the resulting rates.
"""

import logging
import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.functions.binding import let
from tonewire.operators.joins import join_lookup_table
from tonewire.sources.storage import Scratch, materialize

log = logging.getLogger(__name__)

# Either explicit weights by value, or an exponent applied to each value's token count to get its
# weight: 0 gives a uniform distribution, 1 preserves the corpus distribution.
Target = Mapping[object, float] | float

_DRAW_BITS = 53
_MIN_CONTENT_WORD_LENGTH = 6


def with_tokens_and_topic(documents: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` columns derived from ``text``.

    Text is tokenized on whitespace. The topic is a bucketed MinHash of the longer words, so texts
    with more vocabulary in common are more likely to share a topic. A text without such words has
    a null topic, and a null text has zero tokens.
    """

    def compute_features(words: Column) -> Column:
        hashes = F.transform(
            words,
            lambda w: F.when(
                F.octet_length(w) >= _MIN_CONTENT_WORD_LENGTH, F.xxhash64(w)
            ),
        )
        topic = F.pmod(F.array_min(hashes), F.lit(n_topics)).cast("int")
        return F.struct(
            F.size(words).cast("bigint").alias("n_tokens"), topic.alias("topic")
        )

    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s"), "")
    features_col = f"described_{uuid.uuid4().hex}"
    fields = {name: F.col(features_col)[name] for name in ("n_tokens", "topic")}
    return (
        documents.withColumn(features_col, let(words, compute_features))
        .withColumns(fields)
        .drop(features_col)
    )


def mix_to_targets(
    documents: DataFrame,
    targets: Mapping[str, Target],
    share: float = 0.5,
    *,
    max_epochs: float = 1,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_iterations: int = 50,
) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``sampled`` flag based on a ``doc_id`` hash.

    In expectation, the sample contains the given ``share`` of total ``n_tokens``, distributed by
    weight across the values of each column in ``targets``. A row counts ``n_copies`` times, at most
    ``max_epochs`` on average. A value with too few tokens even at that cap stays below its target.
    If the targets cannot all be met, the last column is matched most closely. Raking stops when an
    iteration changes no cell's expected number of copies by more than ``tolerance``.

    Null is treated as a regular value. Values missing from a mapping get weight 0, and weights of
    values without tokens are ignored. Null token counts are treated as 0, and cells without tokens
    are never sampled. Rows with the same id, including null, get the same random draw. Empty input
    produces empty output.
    """
    if not targets or not 0 < share <= max_epochs:
        raise ValueError(
            "name at least one target, and a share above 0 and up to max_epochs"
        )
    # Wrap each join key in a struct to make the joins null-safe.
    cell = F.struct(
        *(
            F.struct(F.col(name).alias("value")).alias(f"by_{i}")
            for i, name in enumerate(targets)
        )
    )
    cells = documents.groupBy(cell.alias("cell")).agg(F.sum("n_tokens").alias("tokens"))
    join_key, rate_col = (f"{name}_{uuid.uuid4().hex}" for name in ("cell", "rate"))
    with Scratch(documents.sparkSession) as scratch:
        cells = scratch.store(cells.filter("tokens > 0").select("cell.*", "tokens"))
        columns = [f"by_{i}" for i in range(len(targets))]
        token_targets = [
            _compute_token_targets(cells, *pair, share)
            for pair in zip(columns, targets.values())
        ]
        for column, column_targets in zip(columns, token_targets):
            cells = cells.join(column_targets, column)
        cells = scratch.store(cells.withColumn("rate", F.lit(float(share))))
        rake = partial(_rake_rates, max_rate=float(max_epochs))
        for _ in range(max_iterations):
            cells = scratch.store(
                reduce(rake, columns, cells.withColumn("before", F.col("rate")))
            )
            if cells.filter(
                F.abs(F.col("rate") - F.col("before")) > tolerance
            ).isEmpty():
                break
        else:
            log.warning("the mixture has not settled after %d sweeps", max_iterations)
        rates = materialize(
            cells.select(F.struct(*columns), "rate").toDF(join_key, rate_col)
        )

    expected_copies = F.coalesce(rate_col, F.lit(0.0))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _DRAW_BITS)
        / 2**_DRAW_BITS
    )
    sampling_columns = {
        "probability": F.least(expected_copies, F.lit(1.0)),
        "sampled": uniform_draw < expected_copies,
        "n_copies": F.ceil(expected_copies - uniform_draw),
    }
    return (
        join_lookup_table(documents.withColumn(join_key, cell), rates, join_key)
        .withColumns(sampling_columns)
        .drop(join_key, rate_col)
    )


def _compute_token_targets(
    cells: DataFrame, column: str, target: Target, share: float
) -> DataFrame:
    """Compute the sample's target token count for each value of ``column``."""
    if isinstance(target, Mapping):
        value = F.col(column)["value"]
        weight_cases = (
            F.when(value.eqNullSafe(name), float(weight))
            for name, weight in target.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        weight = F.pow("tokens", float(target))
    marginals = (
        cells.groupBy(column)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("weight", weight)
    )
    total_tokens, total_weight = marginals.agg(F.sum("tokens"), F.sum("weight")).first()
    tokens_per_weight = share * total_tokens / total_weight if total_weight else 0.0
    return marginals.select(
        column, (F.col("weight") * tokens_per_weight).alias(f"goal_{column}")
    )


def _rake_rates(cells: DataFrame, column: str, max_rate: float) -> DataFrame:
    """Scale each cell's ``rate`` (expected copies per row) to the token targets of ``column``."""
    expected_tokens = F.sum(F.col("tokens") * F.col("rate"))
    factor = F.coalesce(
        F.try_divide(F.max(f"goal_{column}"), expected_tokens), F.lit(0.0)
    )
    factors = cells.groupBy(column).agg(factor.alias("factor"))
    scaled_rate = F.least(F.col("rate") * F.col("factor"), F.lit(max_rate))
    return cells.join(factors, column).withColumn("rate", scaled_rate).drop("factor")
