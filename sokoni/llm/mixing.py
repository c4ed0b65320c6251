"""Mix document sources to target weights.

1. Each source gets a share of the mix by weight, up to a number of repeats of its own words.
2. A source's documents fall into about as many blocks as a block has documents, by a hash of
   the row.  In a random order of blocks, whole blocks are drawn until the target is
   reached; the block in which that falls and those after it, one by one, give the documents
   that still fit, longest first.
3. A splitting tree deals the drawn blocks out to the output shards: at each node a random
   draw without replacement sends a part of the blocks left, so that each
   shard's counts by source follow the multivariate hypergeometric law and add up exactly.
4. Each shard takes its number of blocks from each source's order and shuffles its documents.

All random choices are hashes of rows and ``seed``, so reruns agree.  Sizes are words, a NULL text has
none and is never drawn; NULL is a source like any other.  Repeated rows share their draws.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sokoni.llm.common import WORD, staged, text_or_empty


class Mix(NamedTuple):
    """rows: a line per document row (key, doc_id, source, size); sources: source, source_size, target; drawn: key, copy, shard."""

    rows: DataFrame
    sources: DataFrame
    drawn: DataFrame


def row_key() -> Column:
    """What tells a document row from others."""
    return F.xxhash64("doc_id", "source", "text")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """Targets for sources in code-point order (NULL last), which take ``weights`` in turn.

    ``sizes`` has source and source_size.  The targets add up to ``share`` of all words; a source
    stops at ``repeats`` times its size and the others share the rest by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sizes.withColumn("turn", turn).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod("turn", F.lit(len(weights))) + 1)
    ).withColumn("most", repeats * F.col("source_size"))
    # Sources reach their limit in the order of limit by weight.  The common level is the highest of those
    # found by filling the first sources and sharing what is left among the others.
    order = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    filled = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(everything)
    levels = weighed.withColumn(
        "level", (total - filled) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return levels.select("source", "turn", "source_size", F.least(
        "most", F.col("weight") * F.max("level").over(everything)).alias("target"))


def deal_out(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal sources' blocks (turn, n_drawn) out to shards; one row (turn, nth, shard) a block."""
    nodes = blocks.agg(F.flatten(F.array_sort(F.collect_list(F.array_repeat("turn", F.col("n_drawn").cast("int"))))).alias("blocks")).select(
        F.lit(0).alias("shard"), F.lit(shards).alias("width"), "blocks")
    for level in range((shards - 1).bit_length()):
        ranked = F.array_sort(F.transform("blocks", lambda s, i: F.struct(F.xxhash64(F.lit(seed), F.lit(level), "shard", i).alias("h"), s.alias("s"))))
        nodes = nodes.select("shard", "width", F.transform(ranked, lambda x: x["s"]).alias("blocks"), F.expr("width div 2").cast("int").alias("left"))
        nodes = nodes.withColumn("go", F.round(F.size("blocks") * F.col("left") / F.col("width")).cast("int"))
        nodes = nodes.select(F.inline(F.expr("""
            filter(array(struct(shard, left AS width, slice(blocks, 1, go) AS blocks),
                         struct(shard + left AS shard, width - left AS width, slice(blocks, go + 1, size(blocks)) AS blocks)),
                   x -> x.width > 0)""")))
    dealt = nodes.select("shard", F.posexplode("blocks").alias("place", "turn"))
    return dealt.select("turn", F.row_number().over(Window.partitionBy("turn").orderBy("shard", "place")).alias("nth"), "shard")


def fill_up(blocks: DataFrame, placed: DataFrame, ahead: int = 32) -> DataFrame:
    """turn, block and room: what is left to fill when the turn comes to each block that can give documents.

    ``blocks`` are those from the one in which the target falls, about the square root of the number of
    documents.  Their documents' sizes are read for up to ``ahead`` blocks of each source at a time.
    """
    spark, schema = blocks.sparkSession, "turn int, block long, room double"
    waiting, rooms, found = {}, {}, []
    for b in sorted(blocks.select("turn", "rank", "block", "words", "smallest", "room").collect()):
        waiting.setdefault(b["turn"], []).append(b)
        rooms.setdefault(b["turn"], b["room"])
    while True:
        waiting = {turn: left for turn, bs in waiting.items() if (left := [b for b in bs if b["smallest"] <= rooms[turn]])}
        if not waiting:
            return spark.createDataFrame(found, schema)
        asked = spark.createDataFrame([(turn, b["block"], rooms[turn]) for turn, bs in waiting.items() for b in bs[:ahead]], schema)
        sizes = {(r["turn"], r["block"]): r["sizes"] for r in placed.join(asked, ["turn", "block"]).where("size <= room").groupBy(
            "turn", "block").agg(F.sort_array(F.collect_list("size"), asc=False).alias("sizes")).collect()}
        for turn, bs in waiting.items():
            for b in bs[:ahead]:
                if b["smallest"] <= rooms[turn]:
                    found.append((turn, b["block"], rooms[turn]))
                for size in sizes[turn, b["block"]]:
                    if size <= rooms[turn]:
                        rooms[turn] -= size
            waiting[turn] = bs[ahead:]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                shard_words: int = 1_000_000, seed: int = 7) -> Mix:
    """Choose which documents the mix takes, how often, and in which shard."""
    rows = staged(docs.select(row_key().alias("key"), "doc_id", "source", F.regexp_count(
        text_or_empty(), F.lit(WORD)).cast("long").alias("size")), "mixing")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    targets = source_targets(sizes, weights, share, repeats)
    sources = staged(targets.join(sizes.select(F.col("source").alias("s"), "n_rows"), F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "turn", "source_size", "target", F.ceil(F.sqrt("n_rows")).cast("int").alias("n_blocks"),
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("full")), "mixing")
    same_source = F.col("source").eqNullSafe(F.col("s"))
    placed = staged(rows.where("size > 0").join(sources.select(F.col("source").alias("s"), "turn", "n_blocks"), same_source).select(
        "turn", F.pmod(F.xxhash64(F.lit(seed), "key"), "n_blocks").alias("block"), "key", "size"), "mixing")

    # Order the blocks of each source at random and find where its last, partial round through them ends.
    order = Window.partitionBy("turn").orderBy(F.xxhash64(F.lit(seed), "turn", "block"), "block")
    blocks = placed.groupBy("turn", "block").agg(F.sum("size").alias("words"), F.min("size").alias("smallest")).join(
        sources.select("turn", "full", (F.col("target") - F.col("full") * F.col("source_size")).alias("rest")), "turn")
    blocks = staged(blocks.withColumns({"rank": F.row_number().over(order), "n_blocks": F.count("*").over(Window.partitionBy("turn")),
                                        "end": F.sum("words").over(order)}), "mixing")
    rooms = staged(fill_up(blocks.where("end > rest").withColumn("room", F.col("rest") - F.col("end") + F.col("words")), placed), "mixing")
    blocks = blocks.join(rooms, ["turn", "block"], "left").select(
        "turn", "block", "rank", "n_blocks", "full", F.col("room").isNotNull().alias("partial"),
        (F.col("full") + (F.col("room").isNotNull() | (F.col("end") <= F.col("rest"))).cast("int")).alias("rounds"))
    fitting = placed.join(rooms, ["turn", "block"]).groupBy("turn", "block", "room").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("order"), "key", "size"))).alias("docs"))
    fitting = fitting.select(F.explode(F.expr("""aggregate(docs, struct(room AS room, cast(array() AS array<bigint>) AS keys), (a, d) ->
        if(d.size <= a.room, struct(a.room - d.size AS room, array_append(a.keys, d.key) AS keys), a)).keys""")).alias("fits")).distinct()

    draws = blocks.withColumn("copy", F.explode(F.expr("filter(sequence(0, cast(rounds AS int)), c -> c < rounds)"))).select(
        "turn", "block", "copy", (F.col("partial") & (F.col("copy") == F.col("full"))).alias("partial"),
        (F.col("copy") * F.col("n_blocks") + F.col("rank")).alias("nth"))
    shards = sources.agg(F.greatest(F.lit(1), F.ceil(F.sum("target") / shard_words)).cast("int")).first()[0] or 1
    dealt = deal_out(draws.groupBy("turn").agg(F.count("*").alias("n_drawn")), shards, seed)
    draws = staged(draws.join(dealt, ["turn", "nth"]).select("turn", "block", "copy", "partial", "shard"), "mixing")
    chosen = placed.join(draws, ["turn", "block"]).join(fitting, F.col("key") == F.col("fits"), "left")
    drawn = staged(chosen.where("NOT partial OR fits IS NOT NULL").select("key", "copy", "shard").distinct(), "mixing")
    return Mix(rows, sources.select("source", "source_size", "target"), drawn)


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: ``docs``' columns, documents repeated as drawn, shard by shard in random order."""
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    return rows.join(mix_sources(docs, **how).drawn, "key").repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64("key", "copy")).select("row.*")


def mix_report(docs: DataFrame, **how) -> DataFrame:
    """doc_id, size, source_size, target and taken (the words that the mix takes of it) of each row."""
    mix = mix_sources(docs, **how)
    times = mix.drawn.groupBy("key").agg(F.count("*").alias("times"))
    sources = mix.sources.withColumnRenamed("source", "s")
    return mix.rows.join(times, "key", "left").join(sources, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken"))
