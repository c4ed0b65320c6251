"""Format conversations for training, in windows of a token budget.

A window is a run of whole turns.  Prefix sums of the turns' tokens choose the
runs: turns whose prefix falls in the same stretch of half the free budget stay
together, and a turn longer than that stands alone, so a window exceeds
the budget only if its system turn or a single turn does.  Each window starts with
the conversation's system turn and up to ``history`` tokens of the turns before it.
Only assistant texts that the window brings for the first time count for the loss.

A turn is written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``
with a line break.  In texts a backslash breaks up control strings (those
of this template and of other common ones) and is itself doubled, so texts come back exactly.

NULL texts and roles are empty.  Turns go by number, NULL last; equal
numbers go by role and text, and repeated rows are turns of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>\n"
# Begins of <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, "$0\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def estimated_tokens(text: Column) -> Column:
    """About four characters a token, and four tokens for the turn's marks."""
    return F.ceil(F.length(text) / 4) + 4


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512, tokens: str | None = None) -> DataFrame:
    """One row per window: conv_id, window, text, n_context and loss.

    n_context is the number of turns at the start that earlier windows hold too, and loss the code-point
    ranges (start, end) of the text to learn.  ``tokens`` names a column with each turn's length, positive; without it, it is estimated.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                         *([F.col(tokens).cast("long").alias("tokens")] if tokens else []))
    if not tokens:
        turns = turns.withColumn("tokens", estimated_tokens(F.col("text")).cast("long"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.asc_nulls_last("turn"), "role", "text")
    placed = turns.withColumn("n", F.row_number().over(order))
    order = whole.orderBy("n")
    placed = placed.withColumns({"end": F.sum("tokens").over(order), "system": (F.col("n") == 1) & (F.col("role") == "system")})
    placed = placed.withColumn("start", F.col("end") - F.col("tokens")).withColumn("stretch", F.greatest(F.lit(1), F.floor(
        (budget - history - F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(whole)) / 2)))
    placed = placed.withColumn("run", F.when(F.col("tokens") > F.col("stretch"), -F.col("n")).otherwise(F.floor(F.col("start") / F.col("stretch"))))
    opens = F.coalesce(F.col("run") != F.lag("run").over(order), F.lit(True)) & ~F.coalesce(F.lag("system").over(order), F.lit(False))
    placed = placed.withColumn("opens", opens).withColumn("own", F.sum(F.col("opens").cast("int")).over(order) - 1)
    # A later window repeats a turn if it opens within ``history`` tokens of the turn's start.
    soon = F.collect_list(F.when(F.col("opens"), F.col("own"))).over(whole.orderBy("start").rangeBetween(0, history))
    placed = placed.withColumns({"soon": soon, "last": F.max("own").over(whole)})
    windows = F.when(F.col("system"), F.sequence(F.lit(0).cast("long"), "last")).otherwise(
        F.array_union(F.array("own"), F.filter("soon", lambda w: w > F.col("own"))))
    shown = placed.select("conv_id", "n", "own", "role", F.explode(windows).alias("window"),
                          F.concat(F.lit(START), F.url_encode("role"), F.lit("\n")).alias("head"), escape(F.col("text")).alias("body"))
    inside = Window.partitionBy("conv_id", "window").orderBy("n")
    length = F.length("head") + F.length("body") + len(END)
    shown = shown.withColumn("at", F.sum(length).over(inside) - length + F.length("head"))
    learn = F.when((F.col("role") == "assistant") & (F.col("own") == F.col("window")),
                   F.struct(F.col("at").alias("start"), (F.col("at") + F.length("body")).alias("end")))
    segments = F.array_sort(F.collect_list(F.struct("n", F.concat("head", "body", F.lit(END)).alias("text"))))
    return shown.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(segments, lambda s: s["text"]), "").alias("text"),
        F.count_if(F.col("own") != F.col("window")).alias("n_context"), F.array_sort(F.collect_list(learn)).alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as array<struct<role, text>>."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(F.url_decode(F.substr(role, F.lit(len(START) + 1))).alias("role"),
                        unescape(F.substr(part, F.length(role) + 2)).alias("text"))

    parts = F.split(text, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read each conversation back from its windows and sum it up.

    n_turns and turns_sha256 (over role, line break, text, line break of each turn), loss_chars and
    loss_sha256 (over all text to learn), and formatted_chars over all windows.
    """
    turns = read_turns(F.col("text"))
    windows = formatted.select(
        "conv_id", "window", F.length("text").alias("chars"),
        F.filter(turns, lambda t, i: i >= F.col("n_context")).alias("turns"),
        F.array_join(F.transform("loss", lambda x: unescape(F.substr("text", (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int")))), "").alias("learned"))
    windows = windows.select("conv_id", "window", "chars", "learned", F.size("turns").alias("n"), F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"))
    parts = F.array_sort(F.collect_list(F.struct("window", "said", "learned")))
    whole = windows.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), parts.alias("parts"), F.sum("chars").alias("formatted_chars"))
    whole = whole.withColumn("learned", F.array_join("parts.learned", ""))
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
