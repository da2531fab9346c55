"""Replace PII with keyed, format-preserving pseudonyms using only Spark SQL functions.

Masking would teach a model that card numbers look like ``[CARD]``, whereas pseudonyms look
realistic. A pseudonym depends only on the secret and the value, so equal values stay linked across
documents and runs without a lookup table. The operation is a projection and requires no shuffle.
"""

import hashlib
import uuid
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.llm.feistel import permute
from tonewire.llm.pii_dates import DATE_FORMATS
from tonewire.llm.pii_formats import IDENTIFIER_FORMATS, PiiFormat

FORMATS = (*IDENTIFIER_FORMATS, *DATE_FORMATS)
KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))

# A match must not start inside a word or after a decimal point.
_START_BOUNDARY = r"(?<![A-Za-z0-9])(?<![0-9]\.(?=[0-9]))"


def pseudonymize(
    documents: DataFrame,
    secret: str,
    kinds: Collection[str] = KINDS,
    *,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymize valid PII of the given ``kinds`` in ``text`` and record it in ``pii_kinds``.

    Matches that fail checksum, range or date validation are left unchanged, as is all other text.
    Distinct values never share a pseudonym, and ``inverse`` with the same secret restores the
    originals. As with any permutation, a value maps to itself with probability 1/N, where N is the
    number of values in its format. A restored date is the same day, but may gain or lose a leading
    zero or the full month name if its pseudonym matches two layouts, as ``12 May 1980`` does.

    Each row is scanned independently and in full, regardless of length. Null text stays null and
    gets an empty list. The query plan contains a hash of the secret, so treat Spark's event logs as
    being as sensitive as the secret itself.
    """
    if not secret or not kinds or not set(kinds) <= set(KINDS):
        raise ValueError(
            f"give a secret, and one or more of the kinds {', '.join(KINDS)}"
        )
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]
    pattern = f"{_START_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)})"
    temp_col = f"found_{uuid.uuid4().hex}"
    matches = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(pattern), 0)
    pseudonymized = F.transform(
        matches, lambda value: _pseudonymize_match(value, formats, secret, inverse)
    )

    replacements = F.col(temp_col)
    segments = F.zip_with(
        F.split("text", pattern),
        replacements["value"],
        lambda prefix, value: F.concat_ws("", prefix, value),
    )
    columns = {
        "text": F.when(F.size(replacements) > 0, F.concat_ws("", segments)).otherwise(
            F.col("text")
        ),
        "pii_kinds": F.array_compact(replacements["kind"]),
    }
    return (
        documents.withColumn(temp_col, pseudonymized)
        .withColumns(columns)
        .drop(temp_col)
    )


def _pseudonymize_match(
    value: Column, formats: Sequence[PiiFormat], secret: str, inverse: bool
) -> Column:
    """Return a match's ``kind`` and new ``value``, or a null kind and the original if invalid."""

    def make_result(kind: str | None, text: Column) -> Column:
        return F.struct(F.lit(kind).cast("string").alias("kind"), text.alias("value"))

    cases = []
    for fmt in formats:
        key = F.lit(hashlib.sha256(f"{fmt.kind}:{secret}".encode()).hexdigest())
        pseudonym = fmt.pseudonym(value, partial(permute, key=key, inverse=inverse))
        result_if_valid = F.when(fmt.is_valid(value), make_result(fmt.kind, pseudonym))
        cases.append(F.when(value.rlike(f"^(?:{fmt.pattern})$"), result_if_valid))
    return F.coalesce(*cases, make_result(None, value))
