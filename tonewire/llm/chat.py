"""Formatting conversations as training texts with a loss mask, with SQL functions only.

No text can forge a turn: each one is parsed back from its rendering and escaped until that gives
the source (:mod:`tonewire.llm.chat_template`). That happens where the turn is read, before the one
shuffle, so all tasks share the work of a crowded conversation.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewire.functions.binding import with_pushdown_barrier, let
from tonewire.llm.chat_template import ChatTemplate


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """One training text per conversation, from ``conv_id``, ``turn``, ``role`` and ``text``.

    Gives ``conv_id``, ``part``, ``formatted``, ``n_escaped`` (turns that needed escaping) and
    ``loss_spans``: where the texts of the ``loss_roles`` lie, in order, as ``start`` and ``length``
    in code points from 0 and as ``byte_start`` and ``byte_length`` in UTF-8.

    A formatted text is one value, so it has to fit into a task. Where conversations may not, set
    ``turns_per_part``: each range of so many turn numbers then becomes a ``part`` of its own, and
    the parts are spread over the cluster. Otherwise ``part`` is 0.

    Rows are ordered by turn, null last, and ties by role and text. Repeated rows are all kept. Null
    roles and texts are empty, and the rows with a null ``conv_id`` form one conversation. Texts are
    never cut, but malformed UTF-8 becomes replacement characters. Other columns are ignored, and an
    empty table gives no rows.
    """
    part = F.floor(F.col("turn") / turns_per_part) if turns_per_part else F.lit(0)
    role, text = (
        F.make_valid_utf8(F.coalesce(n, F.lit(""))).alias(n) for n in ("role", "text")
    )
    rows = turns.select(
        "conv_id", part.cast("bigint").alias("part"), "turn", role, text
    )
    rows = rows.withColumn(
        "escaped", with_pushdown_barrier(template.escaped(F.col("role"), F.col("text")))
    )
    # Only the few turns that needed escaping take their source through the shuffle as well.
    escaped = F.col("escaped")
    keys = ["conv_id", "part"] if turns_per_part else ["conv_id"]
    unescaped = F.nullif(F.struct("role", "text"), escaped).alias("unescaped")
    rows = rows.select("conv_id", "part", "turn", escaped, unescaped).repartition(*keys)

    source = F.coalesce("unescaped", escaped)
    in_order = Window.partitionBy(*keys).orderBy(F.col("turn").asc_nulls_last(), source)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    span = []
    for prefix, size in (("", F.length), ("byte_", F.octet_length)):
        before = F.coalesce(
            F.sum(size(template.render(escaped))).over(earlier), F.lit(0)
        )
        start = before + size(template.header(escaped["role"]))
        span.append(start.cast("int").alias(f"{prefix}start"))
        span.append(size(escaped["text"]).alias(f"{prefix}length"))
    placed = rows.select(
        "conv_id",
        "part",
        F.row_number().over(in_order).alias("place"),
        template.render(escaped).alias("rendered"),
        F.isnotnull("unescaped").alias("is_escaped"),
        F.when(source["role"].isin(*loss_roles), F.struct(*span)).alias("span"),
    )
    rendered = F.sort_array(F.collect_list(F.struct("place", "rendered")))["rendered"]
    return placed.groupBy("conv_id", "part").agg(
        F.concat_ws("", rendered).alias("formatted"),
        F.count_if("is_escaped").alias("n_escaped"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate
) -> Column:
    """The texts under the loss mask, cut out of the ``formatted`` text and unescaped."""

    def cut(data: Column, span: Column) -> Column:
        return F.substring(data, span["byte_start"] + 1, span["byte_length"]).cast(
            "string"
        )

    return let(
        formatted.cast("binary"),
        lambda data: F.transform(
            loss_spans, lambda span: template.unescape(cut(data, span))
        ),
    )


def audit_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Sizes and digests of what a reader gets from formatted conversations, to audit them.

    ``turns_sha256`` covers role, line feed, text and line feed of each parsed turn, and
    ``loss_sha256`` the texts under the loss mask with nothing between them.
    """
    formatted = F.col("formatted")
    recovered = conversations.withColumns(
        {
            "turns": template.parse(formatted),
            "loss": F.concat_ws(
                "", extract_loss_texts(formatted, F.col("loss_spans"), template)
            ),
        }
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return recovered.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )
