"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling of blocks.

A source with weight w must have placed w * t blocks after t slots. Its block number j
(from 0) may not be placed before slot floor(j / w) and must be placed by slot
ceil((j + 1) / w). Always placing the block that may go and is due first keeps every source
less than one block from its target at every slot. With whole shares as weights the schedule
repeats after as many slots as there are shares, so one cycle places any number of blocks.

Sources with at most one share may be millions, and any slot of their cycle keeps them within one
block. They are scheduled as one source, whose turns are dealt to them: a source with a share of
1/4 takes the same turn in every fourth cycle, and others take it in the cycles between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import stored

# Characters of one source that follow each other in the mix.
BLOCK_CHARS = 1_000_000
# Rows of a source whose sizes are summed in one window.
ROWS_PER_CHUNK = 1_000
# The least share of a source is 2 to the power of minus this.
LEAST_SHARE_BITS = 40


def tempered_shares(documents: DataFrame, exponent: float = 0.5, resolution: int = 1_000) -> DataFrame:
    """(source, share): shares, about ``resolution`` in all, in proportion to size ** ``exponent``.

    An exponent of 1 keeps the sources' own proportions and 0 makes them equal; between, large
    sources give way to small ones. Shares above one are whole numbers; null is a source.
    """
    sizes = documents.groupBy("source").agg((F.sum(F.coalesce(F.length("text"), F.lit(0))) + 1).cast("double").alias("size"))
    weights = sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))
    share = F.col("weight") / weights.select(F.sum("weight")).scalar() * resolution
    return weights.select("source", F.when(share < 1, share).otherwise(F.round(share)).alias("share"))


def _usable_share(share: Column, source: Column) -> Column:
    """A whole number, or a power of two below one; null and shares that are not positive count as one.

    A smaller share goes up or down to a power of two by the hash of its source, with such odds
    that many of them keep their sum.
    """
    power = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(share)), F.lit(-LEAST_SHARE_BITS)))
    odds = F.pmod(F.xxhash64(source, F.lit("share")), F.lit(1 << 20)) / (1 << 20)
    return F.when(share >= 1, F.round(share)).when(share > 0, F.when(odds < share / power - 1, power * 2).otherwise(power)).otherwise(1.0)


def fair_cycle(shares: DataFrame) -> DataFrame:
    """One cycle of the schedule: (source, share, cycle_length, turn, offset).

    ``turn`` counts a source's blocks within the cycle and ``offset`` is the slot of that
    block. The cycle is one fold over its slots; its size depends on the shares alone.
    """
    listed = shares.agg(F.sort_array(F.collect_list(F.struct("share", "source"))).alias("sources"), F.sum("share").alias("slots"))
    due = "transform(state.done, (d, i) -> struct(((d + 1) * slots + sources[i].share - 1) div sources[i].share as due, i as i, d * slots div sources[i].share as from_slot))"
    scheduled = listed.where("slots > 0").selectExpr("sources", "slots", f"""
        aggregate(
            sequence(0L, slots - 1),
            struct(transform(sources, s -> 0L) as done, cast(array() as array<struct<i:int,turn:bigint>>) as placed),
            (state, slot) -> transform(
                array(array_min(filter({due}, x -> x.from_slot <= slot)).i),
                pick -> struct(
                    transform(state.done, (d, i) -> if(i = pick, d + 1, d)) as done,
                    array_append(state.placed, struct(pick as i, state.done[pick] as turn)) as placed
                )
            )[0],
            state -> state.placed
        ) as placed""")
    return scheduled.select("sources", "slots", F.posexplode("placed").alias("offset", "block")).selectExpr(
        "sources[block.i].source as source", "sources[block.i].share as share", "slots as cycle_length", "block.turn as turn", "cast(offset as bigint) as offset"
    )


def _with_start(rows: DataFrame, group: str, ties: str) -> DataFrame:
    """``rows`` with ``start``, the sum of ``size`` over the rows before it in its group, ordered by hash.

    ``place`` is a row's hash. Sizes are summed within chunks of a group first and over its
    chunks after that, so a group with a third of all rows is spread over as many tasks as it
    has chunks.
    """
    chunks = rows.groupBy(F.col(group).alias("of_group")).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_CHUNK).alias("chunks"))
    dealt = rows.join(chunks, F.col(group).eqNullSafe(F.col("of_group"))).withColumn("chunk", F.pmod("place", F.col("chunks"))).drop("of_group", "chunks")
    totals = dealt.groupBy(F.col(group).alias("of_group"), F.col("chunk").alias("of_chunk")).agg(F.sum("size").alias("chunk_size"))
    earlier = Window.partitionBy("of_group").orderBy("of_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("of_group", "of_chunk", F.coalesce(F.sum("chunk_size").over(earlier), F.lit(0)).alias("chunk_start"))
    within = Window.partitionBy(group, "chunk").orderBy("place", ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col(group).eqNullSafe(F.col("of_group")) & (F.col("chunk") == F.col("of_chunk")))
        .withColumn("start", F.col("chunk_start") + F.col("ahead")).drop("ahead", "chunk", "of_group", "of_chunk", "chunk_size", "chunk_start")
    )


def _numbered_blocks(documents: DataFrame, block_chars: int) -> DataFrame:
    """(doc_id, source, block, start_char, size): each source's documents in hashed order, cut by size."""
    sized = documents.select(
        "doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("place"),
    )
    return _with_start(sized, "source", "doc_id").select("doc_id", "source", F.expr(f"start div {block_chars}").alias("block"), F.col("start").alias("start_char"), "size")


def source_turns(shares: DataFrame) -> DataFrame:
    """(source, share, turns, first_turn, period, first_cycle, scheduled): the turns of every source.

    A source has ``turns`` turns from ``first_turn`` on of those that ``scheduled`` has in a cycle, in
    every ``period``-th cycle from ``first_cycle`` on. ``scheduled`` is the source itself, as a struct, or
    null for all sources with a share of one or less. ``shares`` has usable shares, once per source.
    """
    own = shares.where("share > 1").selectExpr("source", "share", "cast(share as bigint) as turns", "0L as first_turn", "1L as period", "0L as first_cycle", "struct(source as name) as scheduled")
    small = shares.where("share <= 1").select("source", "share", (1 / F.col("share")).cast("long").alias("period"), F.lit(1).alias("size"), F.xxhash64("source").alias("place"))
    # At most one row per power of two. Shorter periods come first, so that each source's part of a turn starts at a multiple of its share.
    before = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    taken = small.groupBy("period").agg(F.sum("share").alias("taken")).select(F.col("period").alias("for_period"), F.coalesce(F.sum("taken").over(before), F.lit(0.0)).alias("taken"))
    placed = _with_start(small, "period", "source").join(taken, F.col("period") == F.col("for_period")).withColumn("at", F.col("taken") + F.col("start") * F.col("share"))
    # A source with the part [p, p + share) of a turn takes it in the cycles whose binary digits, mirrored behind the point, lie in there.
    digits = "lpad(bin(cast((at - floor(at)) * period as bigint)), cast(log2(period) as int), '0')"
    dealt = placed.selectExpr(
        "source", "share", "1L as turns", "cast(floor(at) as bigint) as first_turn", "period",
        f"if(period = 1, 0L, cast(conv(reverse({digits}), 2, 10) as bigint)) as first_cycle", "cast(null as struct<name:string>) as scheduled",
    )
    return own.unionByName(dealt)


def mix_sources(documents: DataFrame, shares: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The place of every document in the mix: (doc_id, source, share, block, slot, start_char, n_chars).

    Reading by (slot, start_char) yields blocks of about ``block_chars`` characters; a document
    belongs to the block in which it starts. While all sources last, each is less than one
    block from its share; the slots of a source that has run out stay empty, and the others
    keep their proportions. No document is dropped or repeated. ``shares`` is (source, share), a
    source once; sources without a positive one, null included, are mixed with share 1. Shares
    above one are rounded to whole numbers and smaller ones to powers of two, as returned. One
    task schedules the sources with two shares or more: keep their sum to some thousands.
    Null texts have no characters; each of several rows with the same doc_id has its own place.
    """
    present = documents.select("source").distinct()
    given = shares.select(F.col("source").alias("of_source"), F.col("share").cast("double").alias("share"))
    complete = present.join(given, F.col("source").eqNullSafe(F.col("of_source")), "left").select("source", _usable_share(F.col("share"), F.col("source")).alias("share"))
    # Stored, so that its size is known and the rows of a large source need not meet in one task.
    turns = stored(source_turns(complete).withColumnRenamed("source", "of_source"), "source-turns")
    # The turns of small sources are as many as their shares need.
    scheduled = turns.groupBy(F.col("scheduled").alias("source")).agg(F.max(F.col("first_turn") + F.col("turns")).alias("share"))
    cycle = fair_cycle(scheduled).select(F.col("source").alias("in_cycle"), "cycle_length", "turn", "offset")
    return (
        _numbered_blocks(documents, block_chars).join(turns, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("at_turn", F.expr("first_turn + block % turns"))
        .join(cycle, F.col("scheduled").eqNullSafe(F.col("in_cycle")) & (F.col("at_turn") == F.col("turn")))
        .select("doc_id", "source", "share", "block", (F.expr("(block div turns) * period + first_cycle") * F.col("cycle_length") + F.col("offset")).alias("slot"),
                "start_char", F.col("size").alias("n_chars"))
    )


def first_places(places: DataFrame) -> DataFrame:
    """(doc_id, place): the first (slot, start_char) of every doc_id."""
    return places.groupBy("doc_id").agg(F.min(F.struct("slot", "start_char")).alias("place"))


def in_mixed_order(documents: DataFrame, places: DataFrame) -> DataFrame:
    """The whole documents, sorted by their place in the mix; columns and rows stay as they are.

    Rows that repeat a doc_id follow each other at its first place.
    """
    placed = documents.alias("d").join(first_places(places).alias("p"), F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")), "left")
    return placed.orderBy("p.place.slot", "p.place.start_char").select("d.*")
