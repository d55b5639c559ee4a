"""Chat formatting: turns become training windows with a loss mask.

A conversation longer than the token budget is cut into windows at turn borders. Prefix
sums of turn tokens place every turn in a span of at most `span_tokens`; a single longer
turn has a span of its own. Each window repeats the system turn and a limited history
before its new turns, and its loss mask covers the assistant texts among the new turns
only, so every assistant text is trained once.

A turn is written as `<turn role>text</turn>` and a line feed. A text that holds such a
marker gets a backslash inside it, so no text can open or close a turn, and reading takes
that backslash out again. All other text stays as it is.

Defined cases: NULL text is empty; a NULL role is an empty role and is not trained; rows
are ordered by turn (NULL first), then role and text, and repeated rows count each time;
extra columns are ignored; an empty table gives an empty result. Only built-in column
expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"


@dataclass(frozen=True)
class ChatWindows:
    """Token limits of a window: its new turns and the history repeated before them."""

    span_tokens: int = 1024
    history_tokens: int = 512  # at most span_tokens
    characters_per_token: int = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(/?)(\\*)turn([ >])", r"<$1$2\\turn$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(/?)(\\*)\\turn([ >])", r"<$1$2turn$3")


def _placed_turns(conversations: DataFrame, rule: ChatWindows) -> DataFrame:
    """Turns in order with their written form, the prefix sum of tokens and their span."""
    rows = conversations.select(
        "conv_id", "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    head = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">"))
    rows = rows.withColumns({"head": head, "body": escape(F.col("text"))})
    rows = rows.withColumn("written", F.concat("head", "body", F.lit(TURN_END)))
    rows = rows.withColumn("tokens", F.ceil(F.length("written") / rule.characters_per_token))
    rows = rows.select(
        "conv_id", F.row_number().over(order).alias("place"), "role", "written", "tokens",
        F.length("head").alias("head_chars"), F.length("body").alias("body_chars"),
        (F.sum("tokens").over(so_far) - F.col("tokens")).alias("start"),
        F.first(F.struct("role", "written")).over(so_far).alias("first"))
    cell = F.floor(F.col("start") / rule.span_tokens)
    # A turn that runs over the end of its cell stands alone, after the turns inside the cell.
    over = (F.col("start") + F.col("tokens") > (cell + 1) * rule.span_tokens).cast("long")
    system = F.when(F.col("first.role") == "system", F.col("first.written"))
    return rows.withColumns({"span": 2 * cell + over, "system": system}).drop("first", "tokens")


def format_chats(conversations: DataFrame, rule: ChatWindows = ChatWindows()) -> DataFrame:
    """One row per window: conv_id, window, text, repeated, loss.

    `repeated` is the number of turns at the window's start that an earlier window has
    shown. `loss` lists the trained stretches of `text` as (start, length) in characters,
    counted from 0.
    """
    turns = _placed_turns(conversations, rule)
    # A history is no longer than a cell, so a turn can only be history in the windows of
    # its own cell and of the next one.
    windows = F.sequence(F.col("span"), F.col("span") - F.col("span") % 2 + 3)
    offered = turns.select("*", F.explode(windows).alias("window"))
    new = F.col("span") == F.col("window")
    own = Window.partitionBy("conv_id", "window")
    offered = offered.withColumn("opens", F.min(F.when(new, F.col("start"))).over(own))
    shown = offered.where(new | (F.col("start") >= F.col("opens") - rule.history_tokens))
    turn = F.struct("place", (~new).alias("old"), "role", "head_chars", "body_chars", "written")
    grouped = shown.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.first("system").alias("system"))
    # The system turn goes in front unless the window starts with it anyway.
    again = F.col("system").isNotNull() & (F.col("turns")[0]["place"] > 1)
    grouped = grouped.withColumn("front", F.when(again, F.col("system")).otherwise(""))
    loss = F.expr("""
        aggregate(turns,
          struct(length(front) AS at, CAST(array() AS array<struct<start:int,length:int>>) AS loss),
          (a, t) -> struct(
            a.at + length(t.written) AS at,
            CASE WHEN NOT t.old AND t.role = 'assistant'
                 THEN concat(a.loss, array(struct(a.at + t.head_chars AS start, t.body_chars AS length)))
                 ELSE a.loss END AS loss),
          a -> a.loss)""")
    repeated = F.size(F.filter("turns", lambda t: t["old"])) + again.cast("int")
    return grouped.select(
        "conv_id", "window",
        F.concat("front", F.array_join(F.transform("turns", lambda t: t["written"]), "")).alias("text"),
        repeated.alias("repeated"), loss.alias("loss"))


def read_turns(text: Column) -> Column:
    """The (role, text) turns written in a window."""
    parts = F.filter(F.split(text, TURN_END), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.regexp_extract(part, "^<turn ([^>]*)>", 1)).alias("role"),
        unescape(F.regexp_replace(part, "^<turn [^>]*>", "")).alias("text")))


def read_loss(text: Column, loss: Column) -> Column:
    """The texts under a window's loss mask, as one string."""
    return F.array_join(F.transform(
        loss, lambda span: unescape(F.substring(text, span["start"] + 1, span["length"]))), "")


def chat_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and hashes of what its windows hold, read back from them."""
    turns = F.filter(read_turns(F.col("text")), lambda t, i: i >= F.col("repeated"))
    parts = windows.select(
        "conv_id", "window", F.size(turns).alias("n"), F.length("text").alias("chars"),
        F.array_join(F.transform(turns, lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        read_loss(F.col("text"), F.col("loss")).alias("loss"))
    joined = lambda c: F.array_join(F.transform("parts", lambda p: p[c]), "")
    return (parts.groupBy("conv_id")
            .agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                 F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("parts"))
            .select("conv_id", "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"),
                    F.length(joined("loss")).cast("long").alias("loss_chars"),
                    F.sha2(joined("loss"), 256).alias("loss_sha256"),
                    F.col("formatted_chars").cast("long")))
