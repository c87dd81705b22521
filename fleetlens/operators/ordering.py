"""Numbering rows within groups without gathering a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``by`` following ``order`` (which must be total).

    A window partitioned by the group would put a group holding a third of all rows in one task.
    Instead rows are range-partitioned on (group, order), which splits a large group over many
    tasks, and each task numbers its sorted rows. A small table of per-task pieces, one row per
    (task, group), gives every piece the count of its group's rows in earlier tasks, and that
    offset is added back. The numbered rows are checkpointed, which also cuts their lineage.
    """
    keys = [F.col(c) for c in by] + [o.alias(f"__o{i}") for i, o in enumerate(order)]
    cols = list(by) + [f"__o{i}" for i in range(len(order))]
    x = df.select("*", *keys[len(by):]).repartitionByRange(*cols).sortWithinPartitions(*cols)
    x = x.withColumn("__pid", F.spark_partition_id()).withColumn("__pos", F.monotonically_increasing_id())
    # task ids and positions must be the same in both uses below, so they are written once to the
    # shared checkpoint folder instead of being recomputed under a possibly different plan
    from fleetlens.session import shared_dir

    shared_dir(df.sparkSession)
    x = x.checkpoint(eager=True)
    pieces = x.groupBy("__pid", *by).agg(F.min("__pos").alias("__start"), F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    j = x.join(pieces.select("__pid", *by, "__start", "__before"), ["__pid", *by])
    rank = (F.col("__pos") - F.col("__start") + 1 + F.col("__before")).cast("int")
    return j.withColumn(name, rank).drop("__pid", "__pos", "__start", "__before", *cols[len(by):])


# Rows per piece of a group when running maxima are split over tasks.
PIECE_ROWS = 65536


def running_max(df: DataFrame, by: Sequence[str], order: str, values: dict[str, Column],
                inclusive: bool = True, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Add, per ``values`` entry, the maximum of its expression over the earlier rows of the group.

    ``order`` is an integer position that is unique within a group, such as a line number; with
    ``inclusive`` the row itself counts too. A maximum over structs that start with the order
    column gives "the last non-NULL value". A group is cut into pieces of ``piece_rows``
    consecutive positions, so a group of any size spreads over many tasks; each piece takes
    running maxima over itself, and the maxima of the earlier pieces of the same group (a table
    of one row per piece) are carried into it.
    """
    x = df.withColumn("__piece", F.floor(F.col(order) / F.lit(piece_rows)))
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*by, "__piece").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    local = x.select("*", *[F.max(e).over(w).alias(f"__l_{n}") for n, e in values.items()])
    pieces = x.groupBy(*by, "__piece").agg(*[F.max(e).alias(f"__m_{n}") for n, e in values.items()])
    wp = Window.partitionBy(*by).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.select(*by, "__piece", *[F.max(f"__m_{n}").over(wp).alias(f"__c_{n}") for n in values])
    j = local.join(carried, [*by, "__piece"])
    for n in values:
        j = j.withColumn(n, F.greatest(F.col(f"__l_{n}"), F.col(f"__c_{n}")))
    return j.drop("__piece", *[f"__l_{n}" for n in values], *[f"__c_{n}" for n in values])


def sum_before(df: DataFrame, by: Sequence[str], order: str, value: Column, name: str, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the group, 0 for its first row.

    ``order`` and the pieces of a group are those of :func:`running_max`; here each piece takes
    over the total of the pieces before it.
    """
    x = df.withColumn("__piece", F.floor(F.col(order) / F.lit(piece_rows))).withColumn("__v", value)
    earlier = Window.unboundedPreceding, -1
    inside = F.sum("__v").over(Window.partitionBy(*by, "__piece").orderBy(order).rowsBetween(*earlier))
    totals = x.groupBy(*by, "__piece").agg(F.sum("__v").alias("__t"))
    carried = F.sum("__t").over(Window.partitionBy(*by).orderBy("__piece").rowsBetween(*earlier))
    j = x.withColumn("__inside", inside).join(totals.select(*by, "__piece", carried.alias("__carried")), [*by, "__piece"])
    total = F.coalesce("__inside", F.lit(0)) + F.coalesce("__carried", F.lit(0))
    return j.withColumn(name, total).drop("__piece", "__v", "__inside", "__carried")
