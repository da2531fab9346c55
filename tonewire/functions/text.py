"""Tokenization, stop word removal and term frequencies for the classifier."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewire.functions.binding import let

# A token is a sequence of two or more ASCII letters, digits or underscores.
TOKEN_PATTERN = r"\w{2,}"


def tokenize(column: str) -> Column:
    """Split a text column into lowercase tokens, preserving order and duplicates."""
    return F.expr(_tokens_sql(column))


def extract_terms(column: str, stop_words: Iterable[str]) -> Column:
    """Tokenize a text column and remove stop words.

    Uses a SQL expression because ``isin`` makes one JVM call per word. Only stop words that match
    the token pattern are included, so none needs escaping.
    """
    stop_word_literals = [
        f"'{word}'"
        for word in stop_words
        if re.fullmatch(TOKEN_PATTERN, word, re.ASCII)
    ]
    if not stop_word_literals:
        return tokenize(column)
    return F.expr(
        f"filter({_tokens_sql(column)}, token -> token NOT IN ({', '.join(stop_word_literals)}))"
    )


def term_counts(terms: Column) -> Column:
    """Return one ``(term, tf)`` struct per distinct term in an array, without a shuffle."""

    def run_length_encode(sorted_terms: Column) -> Column:
        end_indices = F.transform(
            sorted_terms,
            lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i),
        )
        return let(
            F.array_compact(end_indices),
            lambda run_ends: F.transform(
                run_ends,
                lambda end, run_index: F.struct(
                    sorted_terms[end].alias("term"),
                    (end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1)))
                    .cast("bigint")
                    .alias("tf"),
                ),
            ),
        )

    return let(F.sort_array(terms), run_length_encode)


def _tokens_sql(column: str) -> str:
    return f"regexp_extract_all(lower(`{column}`), r'{TOKEN_PATTERN}', 0)"
