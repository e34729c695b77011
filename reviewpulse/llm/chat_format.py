"""Chat formatting from event logs, with DataFrame functions only.

A log has one row per event. In the order of their sequence numbers, events build up the messages of
a conversation: ``message`` starts one, ``delta`` appends to the latest one (a streamed piece),
``edit`` replaces its text and ``regenerate`` empties it for the deltas that follow. The final
messages are rendered with turn marks and a loss mask over the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text in which no control string can appear: each of them starts with ``<|``."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of each conversation: ``conv_id``, ``message_no`` (from 1), ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq``, ``kind``, ``role`` and ``text``; other columns are not read.
    An unknown or null kind counts as ``message``. A null text adds nothing, a null role counts as
    empty. Events with equal numbers go by kind, role and text; a null number comes first. Events
    before the first message of a conversation build a message of their own.
    """
    kind = F.when(events["kind"].isin("delta", "edit", "regenerate"), events["kind"]).otherwise("message")
    log = events.select(
        events["conv_id"].alias("conv_id"), events["seq"].alias("seq"), kind.alias("kind"),
        F.coalesce(events["role"], F.lit("")).alias("role"), F.coalesce(events["text"], F.lit("")).alias("text"))
    # "message" sorts after "edit", so among equal numbers a new message comes first by this rank.
    rank = F.when(F.col("kind") == "message", 0).otherwise(1)
    order = Window.partitionBy("conv_id").orderBy("seq", rank, "kind", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (log.withColumn("event_no", F.row_number().over(order))
                .withColumn("message_no", F.greatest(F.lit(1), F.sum(1 - rank).over(so_far)).cast("long"))
                .withColumn("rewrite", F.max(F.when(F.col("kind") != "delta", F.col("event_no"))).over(
                    Window.partitionBy("conv_id", "message_no"))))
    pieces = F.array_sort(F.collect_list(F.when(
        F.col("event_no") >= F.coalesce("rewrite", F.lit(0)),
        F.struct("event_no", F.when(F.col("kind") == "regenerate", "").otherwise(F.col("text")).alias("text")))))
    return (numbered.groupBy("conv_id", "message_no")
            .agg(F.min_by("role", "event_no").alias("role"), pieces.alias("pieces"))
            .select("conv_id", "message_no", "role", F.array_join("pieces.text", "").alias("text")))


def format_chats(events: DataFrame) -> DataFrame:
    """Each conversation of an event log as one training text.

    Returns ``conv_id``, ``formatted`` and ``segments``, an array of ``text`` and ``in_loss`` whose
    texts add up to ``formatted``; the segments in the loss are the escaped texts of the assistant.
    See :func:`fold_events` for the log and its odd cases. A conversation without events has no row.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("&#10;"))
    turn = F.array(
        F.struct(F.concat(F.lit(TURN), role, F.lit(BODY)).alias("text"), F.lit(False).alias("in_loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == TRAINED_ROLE).alias("in_loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("in_loss")))
    return (fold_events(events).select("conv_id", "message_no", turn.alias("turn"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("message_no", "turn"))).alias("turns"))
            .select("conv_id", F.flatten("turns.turn").alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, read back from it: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t, i: i > 0)
    part = lambda t, i: F.element_at(F.split(t, r"<\|text\|>|<\|end\|>", 3), i)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(part(t, 1), F.lit("&#10;"), F.lit("\n"))).alias("role"), unescape(part(t, 2)).alias("text")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and digests of formatted chats, read back from the output of :func:`format_chats`."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"]))
    return (chats.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
                         turns.alias("turns"), F.array_join(learned, "").alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))


def turns_as_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns (``conv_id``, ``turn``, ``role``, ``text``) as a log of whole messages."""
    c = conversations
    return c.select(c["conv_id"], c["turn"].alias("seq"), F.lit("message").alias("kind"), c["role"], c["text"])
