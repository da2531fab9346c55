"""Finding the documents that contain items of an evaluation benchmark, with SQL functions only.

1. The heaviest shingles of each item are its anchors: so many that the others together stay below
   the threshold. Every stretch of text that reaches the threshold therefore holds an anchor.
2. The shingle at every word of every document is looked up among the anchors.
3. All stretches around each hit are compared exactly with the item, by weighted shingles.

Steps 1 and 2 shuffle no document. The result is that of comparing every stretch with every item,
wherever and however a copy was edited.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewire.functions.binding import collection_literal, with_pushdown_barrier, let
from tonewire.llm.frames import annotate_documents, document_key, salted_join
from tonewire.sources.storage import Scratch, materialize

# The compared stretch is wider than the item by this share on each side, to allow for insertions.
_SPAN_MARGIN = 0.25


@dataclass(frozen=True)
class MatchConfig:
    """What counts as a copy of an item.

    The similarity of a stretch of text, up to half as long again as the item, is the share of the
    item's shingle weight that it contains, and must reach ``threshold``. A shingle has
    ``shingle_words`` words, or all of a shorter item, and weighs its inverse frequency among the
    items, so that a common instruction counts little.
    A line that only one item has is also sought by itself if it has ``min_line_words``, because a
    question leaks without its answer too; ``None`` turns that off.

    An index with more than ``max_index_rows`` is broadcast in shards, one pass over the documents
    each. That changes the work, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    min_line_words: int | None = 13
    max_index_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Mark the ``documents`` (``doc_id``, ``text``) that contain items (``item_id``, ``text``).

    Adds ``contaminated`` and ``matches``: for each item found, its ``item_id``, the ``similarity``
    of its best stretch and ``first_word``, the place in the document's words of the first shingle
    that they share. The best match comes first, and of equal ones the smaller id.

    Words are runs of letters and digits in lower case. Texts of any length are searched whole; null
    texts and those without words match nothing, on either side. Every row is judged by its own
    text, also where ids are null or repeated. A repeated item counts once, and a null ``item_id``
    is reported as null. With an empty benchmark all documents are clean.
    """
    with Scratch(documents.sparkSession) as scratch:
        sought = scratch.store(
            _extract_benchmark_passages(benchmark, matching.min_line_words)
        )
        passages = scratch.store(_weighted(sought, matching))
        widths, index_rows = passages.agg(
            F.collect_set(_shingle_width(matching.shingle_words)),
            F.sum(F.size("anchors") + F.size("leading")),
        ).first()
        n_shards = math.ceil((index_rows or 1) / matching.max_index_rows)
        shard = F.pmod(F.xxhash64("passage"), n_shards)
        excerpts = [
            scratch.store(
                _filter_by_word_overlap(
                    _find_candidate_excerpts(documents, part, widths), part
                )
            )
            for part in (passages.filter(shard == number) for number in range(n_shards))
        ]
        similar = _verify_candidates(
            reduce(DataFrame.union, excerpts), passages, matching
        )
        found = materialize(_group_matches_by_document(scratch.store(similar), sought))
    none = F.array().cast(found.schema["matches"].dataType)
    return annotate_documents(
        documents,
        found,
        lambda row: {
            "contaminated": row.isNotNull(),
            "matches": F.coalesce(row["matches"], none),
        },
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle_width(shingle_words: int) -> Column:
    """The words in a shingle, which is no longer than the passage's ``n_words``."""
    return F.least("n_words", F.lit(shingle_words))


def _max_span_words() -> Column:
    return F.col("n_words") + 2 * (F.col("n_words") * _SPAN_MARGIN).cast("int")


def _shingles(words: str, shingle_words: int) -> Column:
    """The shingle at each place of ``words``."""
    width = _shingle_width(shingle_words)
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, width))
    )


def _extract_benchmark_passages(
    benchmark: DataFrame, min_line_words: int | None
) -> DataFrame:
    """The ``words`` of each item and of its own long lines, named by a digest as a ``passage``."""

    def digest(words: Column) -> Column:
        return F.unhex(F.md5(F.concat_ws(" ", words)))

    parts = F.array(whole := _tokenize(F.col("text")))
    if min_line_words is not None:
        lines = F.transform(F.split("text", "\n"), _tokenize)
        parts = F.concat(
            parts, F.filter(lines, lambda line: F.size(line) >= min_line_words)
        )
    items = benchmark.select(
        "item_id", digest(whole).alias("item"), parts.alias("words")
    )
    found = items.withColumn("words", F.explode("words"))
    found = found.withColumns(
        {"passage": digest(F.col("words")), "n_words": F.size("words")}
    )
    owners = found.groupBy("passage").agg(
        (F.min("item") == F.max("item")).alias("has_one_owner")
    )
    sought = salted_join(found, owners, "passage", "item").filter(
        "has_one_owner OR passage = item"
    )
    return sought.filter("n_words > 0").drop("item", "has_one_owner").distinct()


def _weighted(sought: DataFrame, matching: MatchConfig) -> DataFrame:
    """Each ``passage`` once, with its shingles in ``groups`` of one weight and their ``total``.

    Every one of its ``leading`` words begins a shingle of its own, so a text that lacks more than
    ``may_lack`` of them cannot reach the threshold. Nor can one that lacks all its ``anchors``.
    """
    n_items = sought.select("item_id").distinct().count()
    shingles = F.array_distinct(_shingles("words", matching.shingle_words))
    shingle = F.explode(shingles).alias("shingle")
    # Whole numbers add up alike in any order, so a tie with the threshold is always decided alike.
    weight = F.ceil(1000 * F.log1p(n_items / F.count("*"))).alias("weight")
    weights = (
        sought.select("item_id", shingle).distinct().groupBy("shingle").agg(weight)
    )
    passages = sought.drop("item_id").distinct()
    total = F.sum(F.col("weight") * F.size("shingles"))
    # Of equally heavy shingles the long ones become anchors, as texts have them less often.
    ascending = Window.partitionBy("passage").orderBy(
        "weight", F.length("shingle"), "shingle"
    )
    share = F.sum("weight").over(ascending) / F.sum("weight").over(
        Window.partitionBy("passage")
    )
    grouped = (
        salted_join(passages.select("passage", shingle), weights, "shingle", "passage")
        .withColumn("anchor", F.when(share >= matching.threshold, F.col("shingle")))
        .groupBy("passage", "weight")
        .agg(
            F.collect_list("shingle").alias("shingles"),
            F.collect_list("anchor").alias("anchors"),
        )
        .groupBy("passage")
        .agg(
            F.collect_list(F.struct("weight", "shingles")).alias("groups"),
            F.flatten(F.collect_list("anchors")).alias("anchors"),
            total.alias("total"),
            F.ceil((1 - matching.threshold) * total / F.min("weight")).alias(
                "may_lack"
            ),
        )
    )
    n_leading = F.greatest(F.col("n_words") - matching.shingle_words + 1, F.lit(1))
    return passages.join(grouped, "passage").withColumn(
        "leading", F.slice("words", 1, n_leading)
    )


def _find_candidate_excerpts(
    documents: DataFrame, passages: DataFrame, widths: list[int]
) -> DataFrame:
    """For each anchor of a ``passage`` in a document, an ``excerpt`` with all stretches around it.

    The excerpt follows ``skipped`` words of the document.
    """
    index = passages.select("passage", "n_words", F.explode("anchors").alias("anchor"))
    index = index.select(
        "passage", "n_words", F.xxhash64(F.split("anchor", " ")).alias("key")
    )
    texts = documents.select(
        document_key().alias("document"),
        with_pushdown_barrier(_tokenize(F.col("text"))).alias("words"),
    )
    start = F.col("start")
    width = F.col("width")
    reach = _max_span_words()
    last_start = F.greatest(F.size("words") - width, F.lit(0))
    probes = (
        texts.withColumn("width", F.explode(collection_literal(widths, "array<int>")))
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn("key", F.xxhash64(F.slice("words", start + 1, width)))
    )
    # Excerpts are cut on a grid, so that the hits of one copy share them and are compared once.
    cell = start - start % reach
    skipped = F.greatest(cell - reach, F.lit(0))
    return probes.join(F.broadcast(index), "key").select(
        "document",
        "passage",
        "n_words",
        skipped.alias("skipped"),
        F.slice("words", skipped + 1, cell + 2 * reach - skipped).alias("excerpt"),
    )


def _filter_by_word_overlap(hits: DataFrame, passages: DataFrame) -> DataFrame:
    """Many hits only share a common phrase with the item. They go before any shuffle."""
    bounds = F.broadcast(passages.select("passage", "leading", "may_lack"))
    lacking = F.size(F.array_except("leading", "excerpt"))
    possible = hits.join(bounds, "passage").filter(lacking <= F.col("may_lack"))
    return possible.select(hits.columns).distinct()


def _verify_candidates(
    excerpts: DataFrame, passages: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The best stretch of each excerpt, if its exact ``similarity`` reaches the threshold."""
    n_shingles = _max_span_words() - _shingle_width(matching.shingle_words) + 1

    def weight_in(present: Column) -> Column:
        def add(total: Column, group: Column) -> Column:
            return total + group["weight"] * F.size(
                F.array_intersect(group["shingles"], present)
            )

        return F.aggregate("groups", F.lit(0).cast("bigint"), add)

    def best_stretch(shingles: Column) -> Column:
        def rank(shingle: Column, place: Column) -> Column:
            # A stretch loses nothing by moving on to its first shared shingle.
            is_shared = F.exists(
                "groups", lambda each: F.array_contains(each["shingles"], shingle)
            )
            weight = let(F.slice(shingles, place + 1, n_shingles), weight_in)
            negated = F.when(is_shared, -weight).otherwise(0)
            return F.struct(negated.alias("negated"), place.alias("place"))

        return F.array_min(F.transform(shingles, rank))

    weighted = passages.select("passage", "groups", "total")
    best = let(_shingles("excerpt", matching.shingle_words), best_stretch)
    return (
        salted_join(excerpts, weighted, "passage", "document")
        .withColumn("best", with_pushdown_barrier(best))
        .select(
            "document",
            "passage",
            (F.col("skipped") + F.col("best.place")).alias("first_word"),
            (-F.col("best.negated") / F.col("total")).alias("similarity"),
        )
        .filter(F.col("similarity") >= matching.threshold)
    )


def _group_matches_by_document(similar: DataFrame, sought: DataFrame) -> DataFrame:
    """The ``matches`` of each ``document`` that has any."""
    similar = salted_join(
        similar, sought.select("passage", "item_id"), "passage", "document"
    )
    rank = F.struct((-F.col("similarity")).alias("negated"), "item_id", "first_word")
    best = similar.groupBy("document", "item_id").agg(F.min(rank).alias("rank"))
    matches = F.transform(
        F.sort_array(F.collect_list("rank")),
        lambda match: F.struct(
            match["item_id"].alias("item_id"),
            (-match["negated"]).alias("similarity"),
            match["first_word"].alias("first_word"),
        ),
    )
    return best.groupBy("document").agg(matches.alias("matches"))
