"""Intermediate tables in the shared folder, and row positions that survive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import run_dir, settings

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stage(df: DataFrame, job: str, rows: int = 1000) -> DataFrame:
    """Write ``df`` once to a new folder of the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs the
    tasks it ran and nothing before them, and values that depend on the order of rows stay fixed.
    Texts are long, so no more than ``rows`` go to a Python worker at once.
    """
    path = run_dir(df.sparkSession, job)
    with settings(df.sparkSession, {BATCH_ROWS: str(rows)}):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unit_hash(*columns: Column) -> Column:
    """A number from 0 to 1 that is drawn from the values of the columns, always the same for the same values."""
    return F.xxhash64(*columns) / F.lit(2.0**64) + 0.5


def in_order(df: DataFrame, order: list[Column], job: str) -> tuple[DataFrame, int]:
    """Sort ``df`` and add ``_position`` 0, 1, 2, ...; return it with the number of rows.

    Rows are dealt over tasks by ranges of ``order``, which must tell rows apart well enough that
    no value holds a large share of them. Each task's rows are numbered and written; a table with
    one row per task then gives the number of rows before it.
    """
    keys = [f"_order{i}" for i in range(len(order))]
    x = df.select("*", *[c.alias(k) for k, c in zip(keys, order, strict=True)])
    x = x.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys)
    x = stage(x.withColumn("_row", F.monotonically_increasing_id()), job)
    task = F.shiftright("_row", 33)
    # one row per write task: bounded by the number of shuffle partitions
    sizes = x.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = {r["_task"]: (r["_before"], r["_n"]) for r in sizes.withColumn("_before", before).collect()}
    total = sum(n for _, n in offsets.values())
    starts = F.array(*[F.lit(offsets.get(t, (0, 0))[0]).cast("long") for t in range(max(offsets, default=0) + 1)])
    position = F.element_at(starts, (task + 1).cast("int")) + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return x.withColumn("_position", position).drop("_row"), total
