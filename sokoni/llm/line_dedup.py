"""Remove passages that other documents hold too, wherever in a text they stand.

Many texts hold whole paragraphs in one line, so texts are first wrapped into short lines:
after each line break and after each word of seven characters or more.  These lines are
grouped into chunks whose borders depend only on the lines around them: a rolling hash covers
two neighbouring lines, and a chunk ends where it is lower than before and after.  So a
passage is cut alike wherever it stands, and text inserted before it moves no later border.
Chunks hold about ten words, and most passages of 50 words or more have whole chunks in them.

A chunk of fewer than ``min_chars`` characters is joined with those after it until it has as many.
Hashes of these units are counted first, and only units that occur again anywhere are looked at further.
The first copy stays (smallest doc_id, then place in the text).  Others that follow each other in both texts
make one run, which goes if it is equal to the first text's run character by character.
From there the match is followed word by word in both directions while the texts agree, so whole passages go, and documents that an
earlier one holds in full leave nothing behind.

Passages without a repeated unit stay.  A NULL text stays NULL and is never a copy.  Repeated rows are one document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sokoni.llm.common import staged


# The first test rules most places out cheaply.
LINE_END = r"(?<=\s)(?:(?<=\n)|(?<=\S{7}\s))"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def line_chunks(text: Column) -> Column:
    """The text's chunks in order; put together they are the text."""
    def ends(lines: Column) -> Column:
        rolling = F.transform(lines, lambda x, i: F.xxhash64(F.get(lines, i - 1), x))
        return let(rolling, lambda rs: F.filter(F.sequence(F.lit(1), F.size(rs)), lambda e: (
            (F.get(rs, e - 1) < F.get(rs, e - 2)) & (F.get(rs, e - 1) < F.get(rs, e))) | (e == F.size(rs))))

    return let(F.split(text, LINE_END, -1), lambda lines: let(ends(lines), lambda es: F.transform(
        es, lambda e, k: let(F.coalesce(F.get(es, k - 1), F.lit(0)), lambda start: F.array_join(F.slice(lines, start + 1, e - start), "")))))


def unit_size(chunks: Column, min_chars: int) -> Column:
    """How many of the first ``chunks`` have ``min_chars`` characters together; 0 if all have fewer."""
    start = F.struct(F.lit(0).alias("chars"), F.lit(0).alias("n"))
    return F.aggregate(chunks, start, lambda a, x: F.when(a["chars"] >= min_chars, a).otherwise(
        F.struct((a["chars"] + F.length(x)).alias("chars"), (a["n"] + 1).alias("n"))), lambda a: F.when(a["chars"] >= min_chars, a["n"]).otherwise(0))


def unit_sizes(chunks: Column, min_chars: int) -> Column:
    """For each chunk, how many from it on have ``min_chars`` characters; 0 if the text ends before."""
    return F.transform(chunks, lambda x, i: F.when(F.length(x) >= min_chars, 1).otherwise(unit_size(F.slice(chunks, i + 1, min_chars), min_chars)))


def joined(chunks: Column, start: Column, n: Column) -> Column:
    return F.array_join(F.slice(chunks, start + 1, n), "")


def agreeing_chars(text: Column, other: Column, backwards: bool = False) -> Column:
    """How many characters the words have that ``text`` shares with ``other`` at its start, or at its end."""
    def words(x: Column) -> Column:
        found = F.split(x, r"(?<=\s)", -1)
        found = F.filter(found, lambda w: w != "")
        return F.reverse(found) if backwards else found

    def bare(found: Column) -> Column:
        return F.transform(found, lambda w: F.translate(w, " \t\n\x0b\f\r", ""))

    # One character more than the other text has shows whether its last word goes on.
    near = (F.right if backwards else F.left)(text, F.length(other) + 1)
    chars = let(words(near), lambda own: let(
        F.array_position(F.zip_with(bare(own), bare(words(other)), lambda x, y: x.eqNullSafe(y)), False),
        lambda p: F.length(F.array_join(F.slice(own, 1, F.when(p == 0, F.size(own)).otherwise(p - 1).cast("int")), ""))))
    return F.when(F.length(other) > 0, chars).otherwise(0)


def without_runs(chunks: Column, runs: Column) -> Column:
    """The text without ``runs`` of chunks and the words beside them that agree with their first copies' surroundings."""
    def rest(k: Column) -> Column:
        start = F.coalesce(F.get(runs, k - 1)["end"], F.lit(0))
        gap = joined(chunks, start, F.coalesce(F.get(runs, k)["start"], F.size(chunks)) - start)
        return let(gap, lambda g: F.when(g == "", "").otherwise(let(
            F.struct(agreeing_chars(g, F.get(runs, k - 1)["after"]).alias("front"), agreeing_chars(g, F.get(runs, k)["before"], True).alias("back")),
            lambda cut: F.substring(g, cut["front"] + 1, F.greatest(F.lit(0), F.length(g) - cut["front"] - cut["back"])))))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(runs)), rest), "")


def line_breaks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))


def repeated_runs(texts: DataFrame, min_chars: int) -> DataFrame:
    """copy_id and runs (start, end, body, before, after) of the texts' chunks that are later copies.

    body is the first copy's text; before and after are the text around it, as far as a match can reach without another repeated unit.
    """
    units = texts.select("id", "doc_id", "chunks", F.posexplode("sizes").alias("place", "n")).where("n > 0").select(
        "id", "doc_id", "place", "n", F.xxhash64(joined(F.col("chunks"), F.col("place"), F.col("n"))).alias("mark"))
    again = units.groupBy("mark").agg(F.count("*").alias("copies")).where("copies > 1").select("mark")
    again = staged(units.join(again, "mark"), "line_dedup")
    firsts = again.groupBy("mark").agg(F.min(F.struct("doc_id", "id", "place")).alias("first"))

    # Copies that follow each other, or overlap, as their first copies do make one run.  A repeated row is no copy.
    copies = again.join(firsts, "mark").where((F.col("place") != F.col("first.place")) | ~F.col("doc_id").eqNullSafe(F.col("first.doc_id"))).select(
        "id", "place", (F.col("place") + F.col("n")).alias("end"), F.col("first.id").alias("first_id"), (F.col("first.place") - F.col("place")).alias("shift")).repartition("id")
    order = Window.partitionBy("id", "first_id", "shift").orderBy("place")
    opens = F.coalesce(F.col("place") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    runs = copies.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(order)).groupBy("id", "first_id", "shift", "run").agg(
        F.min("place").alias("start"), F.max("end").alias("end"))
    # What an earlier run of the same text covers already is left to that run.
    reached = F.max("end").over(Window.partitionBy("id").orderBy("start", F.desc("end"), "first_id", "shift").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("start", F.greatest("start", reached)).where("start < end")

    # A chunk's end depends on up to three lines before it and one after it, and chunks have two lines or more.
    chunks, start, end = F.col("chunks"), F.col("start") + F.col("shift"), F.col("end") + F.col("shift")
    before = F.greatest(F.lit(0), start - 3)
    following = let(F.slice(chunks, end + 1, min_chars), lambda next: let(unit_size(next, min_chars), lambda n: F.array_join(
        F.slice(next, 1, F.when(n > 0, n + 2).otherwise(F.size(next))), "")))
    found = runs.select(F.col("id").alias("copy_id"), "first_id", "shift", "start", "end").join(dealt(texts), F.col("first_id") == F.col("id"))
    run = F.struct("start", "end", joined(chunks, start, end - start).alias("body"), joined(chunks, before, start - before).alias("before"),
                   following.alias("after"))
    return found.select("copy_id", run.alias("run")).groupBy("copy_id").agg(F.array_sort(F.collect_list("run")).alias("runs"))


def dealt(texts: DataFrame) -> DataFrame:
    """The chunks by id.  Two joins read them in this form, so that Spark shuffles them once."""
    return texts.where("id IS NOT NULL").select("id", "chunks")


def remove_repeated_chunks(docs: DataFrame, min_chars: int = 40, counts: bool = True) -> DataFrame:
    """``docs`` with the repeated passages taken out of text, in the same columns.

    With ``counts``, removed_lines and removed_chars say what went; they take the place of columns of these names.
    """
    row = F.struct(*(F.lit(None).cast("string").alias(c) if c == "text" else F.col(c) for c in docs.columns))
    texts = docs.select(row.alias("row"), "doc_id", line_chunks(F.col("text")).alias("chunks"))
    texts = staged(texts.select("*", unit_sizes(F.col("chunks"), min_chars).alias("sizes"), F.monotonically_increasing_id().alias("id")), "line_dedup", compression="zstd")
    runs = repeated_runs(texts, min_chars)
    equal = F.filter("runs", lambda r: joined(F.col("chunks"), r["start"], r["end"] - r["start"]) == r["body"])
    found = dealt(texts).join(runs.hint("merge"), F.col("id") == F.col("copy_id"), "left").select(
        "id", F.array_join("chunks", "").alias("text"), F.when(F.col("runs").isNotNull(), let(equal, lambda runs: without_runs(F.col("chunks"), runs))).alias("rest"))
    # A text whose last lines went ends without a line break, as it did before.
    left = F.when(F.endswith("text", F.lit("\n")), F.col("rest")).otherwise(F.regexp_replace("rest", r"\n\z", ""))
    found = found.withColumn("left", F.coalesce(left, F.col("text"))).join(texts.where("id IS NOT NULL").select("id", "row"), "id")
    removed = {"removed_lines": line_breaks(F.col("text")) - line_breaks(F.col("left")), "removed_chars": F.length("text") - F.length("left")} if counts else {}
    return found.select(
        *(F.col("left").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in removed),
        *(F.coalesce(n, F.lit(0)).cast("long").alias(c) for c, n in removed.items()))
