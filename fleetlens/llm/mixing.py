"""Mix text sources to target weights in blocks of equally many words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.staging import stage

MOST_PASSES = 3
# blocks of one shard of the mix, unless the corpus has fewer words
BLOCKS = 1 << 14
# pieces into which the seeded order of a source is cut for running sums
PIECES = 1 << 12


def targets(sources: DataFrame, total: Column | None = None) -> DataFrame:
    """Share the words of all sources by weight; none gets more than ``MOST_PASSES`` times its own.

    ``sources`` has one row per source: ``source``, ``size`` and ``weight``. What a source cannot
    take is shared again by weight among the others. Filling the sources that reach their limit
    first, in the order of limit per weight, gives the final shares in one pass.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("size") * MOST_PASSES
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    x = sources.withColumn("_level", left / weights)
    x = x.withColumn("_level", F.when(F.col("_level") * F.col("weight") < limit, F.col("_level")))
    level = F.first("_level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.coalesce(F.least(limit.cast("double"), level * F.col("weight")), limit.cast("double"))
    return x.withColumn("target", share).drop("_level")


def apportion(sources: DataFrame, seats: int) -> DataFrame:
    """Add ``quota``: whole seats for each source in proportion to ``target``, by highest quotients.

    A source that holds ``s`` seats bids ``target / (2 s + 1)`` for the next one. All bids above
    one price win, and that price lies between two that are known from the totals alone; only the
    seats between those two, fewer than twice the number of sources, are ranked one by one.
    Ties go to the first source in code point order, nulls last.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n, total = F.count(F.when(F.col("target") > 0, 1)).over(everything), F.sum("target").over(everything)
    x = sources.withColumn("_n", n).withColumn("_total", total)
    sure = F.floor(F.col("target") * F.greatest(F.lit(seats) - F.col("_n") / 2, F.lit(0.0)) / F.col("_total") + 0.5 - 1e-9)
    most = F.floor(F.col("target") * (F.lit(seats) + F.col("_n") / 2) / F.col("_total") + 0.5 + 1e-9)
    x = x.withColumn("_sure", F.when(F.col("target") > 0, F.greatest(sure, F.lit(0))).otherwise(0))
    x = x.withColumn("_most", F.when(F.col("target") > 0, most).otherwise(0))
    x = x.withColumn("_open", F.lit(seats) - F.sum("_sure").over(everything))
    bids = x.where("_most > _sure").select("source", "target", "_open", F.explode(F.sequence("_sure", F.col("_most") - 1)).alias("s"))
    best = Window.orderBy((F.col("target") / (2 * F.col("s") + 1)).desc(), F.col("source").asc_nulls_last(), "s")
    won = bids.withColumn("_rank", F.row_number().over(best)).where("_rank <= _open")
    won = won.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("_won"))
    x = x.join(won, F.col("source").eqNullSafe(F.col("_source")), "left")
    return x.select(*sources.columns, (F.col("_sure") + F.coalesce("_won", F.lit(0))).cast("long").alias("quota"))


def mix(documents: DataFrame, shards: int = 8, seed: int = 7, blocks: int = BLOCKS) -> DataFrame:
    """Choose how much of each document a mix of all sources takes.

    ``documents`` has ``doc_id``, ``source`` and ``size`` (its words); other columns are ignored.
    The sources weigh 5, 2, 1, 5, ... in code point order, nulls last. The mix has as many words
    as the corpus, in ``shards`` shards of equally many blocks of ``block`` words, and every shard
    gets the same whole number of blocks (``quota``) from a source. A source's documents stand in
    an order drawn from ``seed``, cut into blocks; the mix takes the blocks in a circle from a
    drawn start until the quotas are filled. So it takes every document of a source equally often,
    but for one run of blocks, which it takes once more, and cuts at most the two documents at that
    run's ends. The same rows and seed always give the same mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``passes`` (whole times
    the document is taken) and the words taken once more: ``extra`` of them from word ``cut``
    (from 0) on, going round to the document's start if they pass its end. ``taken`` is the sum.
    An empty document is never taken. Repeated rows are separate documents.
    """
    place = F.xxhash64(F.col("doc_id"), F.lit(seed))
    docs = documents.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), place.alias("_place"))
    docs = stage(docs.withColumn("_piece", F.pmod(F.shiftright("_place", 40), F.lit(PIECES)).cast("int")), "mix")
    # one row for each source and piece, then one for each source
    pieces = docs.groupBy("source", "_piece").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = docs.groupBy("source").agg(F.sum("size").alias("size"))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, (1, 5, 2))), (number % 3 + 1).cast("int")))
    total = docs.agg(F.sum("size")).first()[0] or 0
    block = max(1, -(-total // (shards * blocks)))
    shares = apportion(targets(sources), max(1, total // (shards * block)))
    taken = F.least(F.col("quota") * shards * block, F.col("size") * MOST_PASSES)
    shares = shares.select(
        F.col("source").alias("_source"), F.col("size").alias("source_size"), "target", "quota", taken.alias("_taken"),
        F.when(F.col("size") > 0, F.pmod(F.xxhash64("source", F.lit(seed)), F.col("size"))).alias("_from"),
    )
    shares = pieces.join(shares, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_source"), F.col("_piece").alias("_of"), "_before", "source_size", "target", "quota", "_taken", "_from"
    )
    x = docs.join(shares, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_piece") == F.col("_of")))
    inside = Window.partitionBy("source", "_piece").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    # the document's distance from the start of the run, in the circle of its source's words
    x = x.withColumn("_at", F.when(F.col("source_size") > 0, F.pmod(start - F.col("_from"), F.col("source_size"))).otherwise(0))
    x = x.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("_taken") / F.col("source_size"))).otherwise(0))
    run = F.col("_taken") - F.col("passes") * F.col("source_size")
    # the end of one document may lie past the circle's start; the run reaches that part first
    over = F.greatest(F.lit(0), F.col("_at") + F.col("size") - F.col("source_size"))
    front = F.greatest(F.lit(0), F.least(F.col("size") - over, run - F.col("_at")))
    x = x.withColumn("extra", front + F.least(over, run)).withColumn("cut", F.when(over > 0, F.col("size") - over).otherwise(0))
    return x.select(
        "doc_id", "source", "size", "source_size", "target", "quota", "passes", "cut", "extra",
        F.when(F.col("size") > 0, F.col("passes") * F.col("size") + F.col("extra")).otherwise(0).alias("taken"),
    )
