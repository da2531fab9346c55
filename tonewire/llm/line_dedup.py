"""Remove boilerplate lines that occur on many distinct sites.

A line that one site repeats a million times may be content; one that ten sites share rarely is.
Each task builds a HyperLogLog sketch of the sites per line, and an aggregation merges the sketches,
so even the most frequent line costs one small sketch per task. Exact distinct counts are computed
only for lines whose estimate is too close to the threshold to trust.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.functions.binding import let
from tonewire.llm.frames import annotate_documents, document_key, salted_join
from tonewire.sources.storage import Scratch, materialize

_WHITESPACE = " \t\r\f\v"
# An estimate is trusted if it is more than this many standard errors from the threshold.
_STANDARD_ERRORS = 5


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 5,
    site: Column | str = "source",
    *,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines from ``text`` that occur on at least ``min_sites`` distinct sites.

    Reads ``doc_id``, ``text`` and the ``site`` column, and adds ``removed_lines``, the zero-based
    numbers of the removed lines. ``keep_first`` keeps a line's first occurrence in the document
    with the smallest id (nulls first), so a widely syndicated article stays in the corpus once.

    Lines are split on line feeds and compared by 64-bit hash after trimming whitespace. Blank lines
    are always kept. Null sites are not counted, but their documents are still cleaned. All rows are
    preserved, even with null or duplicate ids, and duplicate rows are cleaned identically. Null
    text stays null, and text with all lines removed becomes empty. Texts are never truncated.
    A sketch has ``2 ** sketch_bits`` registers, which only affects how many lines are recounted.
    """
    with Scratch(documents.sparkSession) as scratch:
        lines = scratch.store(_explode_lines(documents, site))
        boilerplate = scratch.store(
            _find_boilerplate_lines(lines, min_sites, sketch_bits, scratch)
        )
        lines_to_remove = salted_join(lines, boilerplate, "line", "place")
        if keep_first:
            lines_to_remove = lines_to_remove.filter(
                F.col("place") != F.col("first_place")
            )
        line_numbers = F.sort_array(F.collect_set("place.number")).alias("numbers")
        removals = materialize(
            lines_to_remove.groupBy("place.document").agg(line_numbers)
        )

    def build_cleaned_columns(removal: Column) -> dict[str, Column]:
        line_numbers = removal["numbers"]
        return {
            "text": F.when(removal.isNull(), F.col("text")).otherwise(
                _drop_lines(line_numbers)
            ),
            "removed_lines": F.coalesce(line_numbers, F.array()),
        }

    return annotate_documents(documents, removals, build_cleaned_columns)


def _explode_lines(documents: DataFrame, site: Column | str) -> DataFrame:
    """Return each non-blank line's position (``place``) and its ``line`` and ``site`` hashes."""
    texts = documents.select(
        document_key().alias("document"),
        F.when(F.isnotnull(site), F.xxhash64(site)).alias("site"),
        "text",
    )
    lines = texts.select("document", "site", F.posexplode(F.split("text", "\n")))
    trimmed_line = F.btrim("col", F.lit(_WHITESPACE))
    position = F.struct("document", F.col("pos").alias("number"))
    return lines.filter(trimmed_line != "").select(
        position.alias("place"), F.xxhash64(trimmed_line).alias("line"), "site"
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, scratch: Scratch
) -> DataFrame:
    """Return each ``line`` that occurs on at least ``min_sites`` sites, with its ``first_place``."""
    error_margin = math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    candidates = scratch.store(
        lines.groupBy("line")
        .agg(estimate.alias("estimate"), F.min("place").alias("first_place"))
        .filter(F.col("estimate") >= min_sites - error_margin)
    )
    is_above_margin = F.col("estimate") > min_sites + error_margin
    line_sites = lines.select("line", "site").distinct()
    verified = (
        salted_join(line_sites, candidates.filter(~is_above_margin), "line", "site")
        .groupBy("line", "first_place")
        .agg(F.count("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .drop("estimate")
        .unionByName(verified.drop("n_sites"))
    )


def _drop_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split("text", "\n"), join_remaining_lines)
