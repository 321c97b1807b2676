"""Format conversations as training windows of bounded length.

Running sums of the turns' tokens cut a conversation into spans of whole turns.  Each
window repeats the system turn and the last turns before its span as context.  Only
assistant turns of the span itself count for the loss, so each is learned once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>\n"
CONTROL = r"(/?turn>|says>)"
#: A conversation is handled in runs of so many tokens, so that one without end fills no task.  A run
#: starts a new window, which repeats the last turns of the run before as any other does.
RUN_TOKENS = 1 << 20


def escaped(text: Column) -> Column:
    """Break control strings with a backslash; those already broken get one more."""
    return F.regexp_replace(text, r"<(\\*)" + CONTROL, r"<\\$1$2")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)" + CONTROL, r"<$1$2")


def rough_tokens(text: Column) -> Column:
    """Token count without a tokenizer: one for each word piece of up to six letters, digit or sign."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}|[^\s\p{L}\p{N}]"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256,
                 tokens: Callable[[Column], Column] = rough_tokens) -> DataFrame:
    """Windows of at most ``budget`` tokens, ``history`` of them at most for repeated turns.

    Input: conv_id, turn, role, text; other columns are ignored.  Output, one row per
    window: conv_id, first_turn (position of its first new turn, from 1), n_context
    (repeated turns before it), text, and loss_spans, the (start, length) of what counts
    for the loss, in code points from 0.

    Turns go by their number, null numbers last, then by role and text, so repeated rows
    stay and reruns agree.  Null roles and texts count as empty.  A turn is never cut: one
    that exceeds the budget has a window of its own, as long as it needs.  A system turn longer than
    the room left for new turns leaves each of these a window of its own.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", tokens(F.col("text")).cast("long") + 4)  # the marks count, too
    rows = rows.withColumn("pos", F.row_number().over(order)).withColumn(
        "upto", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    leads = (F.col("pos") == 1) & (F.col("role") == "system")
    system = F.first(F.when(leads, F.struct("pos", "role", "text", "upto")), ignorenulls=True)
    runs = rows.withColumn("system", system.over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .groupBy("conv_id", F.floor((F.col("upto") - F.col("tokens")) / RUN_TOKENS).alias("run")).agg(
            F.sort_array(F.collect_list(F.struct("pos", "role", "text", "upto", "tokens"))).alias("turns"),
            F.first("system", ignorenulls=True).alias("system"))

    def start_of(t: Column) -> Column:
        return t["upto"] - t["tokens"]

    earlier = F.lag("turns").over(Window.partitionBy("conv_id").orderBy("run"))
    runs = runs.withColumn("earlier", earlier).withColumn("past", F.coalesce(
        F.filter("earlier", lambda t: start_of(t) >= start_of(F.col("turns")[0]) - history), F.slice("turns", 1, 0))).drop("earlier")

    room = F.lit(budget - history) - F.coalesce("system.upto", F.lit(0))

    def place(state: Column, t: Column) -> Column:
        """Start a new span where the running sum leaves the room of the last one."""
        opens = state["starts"][F.size(state["starts"]) - 1].isNull() | (t["upto"] - state["base"] > F.col("room"))
        return F.struct(
            F.when(opens, t["upto"] - t["tokens"]).otherwise(state["base"]).alias("base"),
            F.when(opens, F.concat(state["starts"], F.array(t["pos"]))).otherwise(state["starts"]).alias("starts"))

    nothing = F.struct(F.lit(0).cast("long").alias("base"), F.array(F.lit(None).cast("int")).alias("starts"))
    cut = runs.withColumn("room", room).withColumn("starts", F.aggregate("turns", nothing, place, lambda s: F.slice(
        s["starts"], 2, F.size(s["starts"]))))
    spans = cut.select("conv_id", "turns", "past", "system", F.posexplode("starts").alias("n", "first"),
                       F.col("starts").alias("all")).withColumn("stop", F.get("all", F.col("n") + 1))
    base = F.col("turns")[0]["pos"]
    new = F.slice("turns", F.col("first") - base + 1, F.coalesce("stop", F.element_at("turns", -1)["pos"] + 1) - F.col("first"))
    spans = spans.withColumn("new", new)
    start = F.col("new")[0]["upto"] - F.col("new")[0]["tokens"]
    before = F.filter(F.concat("past", "turns"), lambda t: (t["pos"] < F.col("first")) & (t["upto"] - t["tokens"] >= start - history)
                      & (F.col("system").isNull() | (t["pos"] > 1)))
    role_text = lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))
    context = F.concat(
        F.when(F.col("system").isNotNull() & (F.col("first") > 1), F.array(role_text(F.col("system"))))
        .otherwise(F.array().cast("array<struct<role:string,text:string>>")), F.transform(before, role_text))
    spans = spans.withColumn("context", context)

    def write(state: Column, t: Column, learn: bool) -> Column:
        head, body = F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(SAYS)), escaped(t["text"])
        at = F.length(state["text"]) + F.length(head)
        spans_now = F.when(t["role"] == "assistant", F.concat(state["loss"], F.array(F.struct(
            at.alias("start"), F.length(body).alias("length"))))).otherwise(state["loss"]) if learn else state["loss"]
        return F.struct(F.concat(state["text"], head, body, F.lit(CLOSE)).alias("text"), spans_now.alias("loss"))

    empty = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    written = spans.withColumn("lead", F.aggregate("context", empty, lambda s, t: write(s, t, False))) \
        .withColumn("out", F.aggregate(F.transform("new", role_text), F.col("lead"), lambda s, t: write(s, t, True)))
    return written.select("conv_id", F.col("first").cast("long").alias("first_turn"),
                          F.size("context").alias("n_context"), F.col("out.text").alias("text"),
                          F.col("out.loss").alias("loss_spans"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows and sum them up, to verify a formatted set.

    Output: conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn),
    loss_chars and loss_sha256 (of all text that counts for the loss), formatted_chars.
    """
    pieces = F.split("text", CLOSE)
    new = F.slice(pieces, F.col("n_context") + 1, F.size(pieces) - 1 - F.col("n_context"))

    def plain(piece: Column) -> Column:
        parts = F.split(piece, SAYS)
        return F.concat(unescaped(F.substring(parts[0], len(OPEN) + 1, F.length(piece))), F.lit("\n"),
                        unescaped(parts[1]), F.lit("\n"))

    read = windows.select(
        "conv_id", "first_turn", F.length("text").alias("chars"), F.size(new).alias("n"),
        F.array_join(F.transform(new, plain), "").alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substring(
            F.col("text"), s["start"] + 1, s["length"]))), "").alias("loss"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("first_turn", "turns", "loss"))).alias("w"))
    loss = F.array_join("w.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        "formatted_chars")
