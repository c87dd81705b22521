"""Idempotent per-batch outputs for streaming queries written through ``foreachBatch``.

Every micro-batch writes into ``batch=<id>/attempt=<uuid>``. A batch replayed after a failure
writes a second, identical attempt instead of deleting the first, and readers take exactly one
complete attempt per batch, so a replay never duplicates rows. Spark's output committer only
publishes an attempt's files when its job commits, so a crashed attempt is invisible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.curated import is_directory
from fleetlens.sources.literals import rows_frame


class BatchLog:
    """Rows written by micro-batches of one streaming query, readable in one batch read.

    With ``range_key`` each batch's rows are also filed under ranges of that integer key (of
    ``range_width`` values each). Keys that grow over time, such as run ids, then keep old
    ranges out of reads that only need recent keys.
    """

    def __init__(self, path: str, schema: str, range_key: str | None = None, range_width: int = 10000):
        self.path = path
        self.schema = schema
        self.range_key = range_key
        self.range_width = range_width

    def _range_of(self, col):
        return F.floor(col / F.lit(self.range_width)).cast("bigint")

    def write(self, df: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        if self.range_key is None:
            df.write.mode("errorifexists").parquet(target)
        else:
            ranged = df.withColumn("key_range", self._range_of(F.col(self.range_key)))
            ranged.repartition("key_range").write.mode("errorifexists").partitionBy("key_range").parquet(target)

    def read_keys(self, spark: SparkSession, keys: DataFrame, upto: int | None = None) -> DataFrame:
        """Rows (up to batch ``upto``) whose ``range_key`` is among ``keys``, reading only their ranges.

        The few range numbers of the keys are gathered first so the scan prunes every other range.
        """
        col = self.range_key
        ranges = [r[0] for r in keys.select(self._range_of(F.col(col)).alias("r")).distinct().collect()]
        rows = self.read_all(spark, upto, ranges=ranges)
        return rows.join(keys.select(col).distinct(), col, "left_semi")

    def _attempt(self, spark: SparkSession, folder: str) -> str | None:
        """One complete attempt in the folder of a batch; an attempt without ``_SUCCESS`` is not one."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        attempts = [a.getPath() for a in fs.listStatus(path(folder)) if a.isDirectory()]
        return min((str(a) for a in attempts if fs.exists(path(a, "_SUCCESS"))), default=None)

    def _complete(self, spark: SparkSession, root: str, prefix: str, above: int, upto: int | None) -> dict[int, str]:
        """The path of one complete attempt for each batch after ``above``, up to ``upto``; no other folder is opened."""
        if not is_directory(spark, root):
            return {}
        top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        found = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(top)
        folders = {f.getPath().getName(): str(f.getPath()) for f in found if f.isDirectory()}
        batches = {int(name[len(prefix):]): path for name, path in folders.items() if name.startswith(prefix)}
        chosen = {b: self._attempt(spark, p) for b, p in sorted(batches.items()) if b > above and (upto is None or b <= upto)}
        return {b: p for b, p in chosen.items() if p}

    @property
    def base_path(self) -> str:
        return self.path + "_base"

    def _read(self, spark: SparkSession, root: str, part: str, paths: list[str]) -> DataFrame:
        extra = ", key_range bigint" if self.range_key is not None and part == "batch" else ""
        schema = self.schema + f", {part} bigint, attempt string" + extra
        return spark.read.schema(schema).option("basePath", root).parquet(*paths)

    def read_all(self, spark: SparkSession, upto: int | None = None, ranges: list[int] | None = None) -> DataFrame:
        """Rows of every batch (up to ``upto`` inclusive), one complete attempt per batch, with ``batch``.

        After a compaction the rows of the batches it covers come from its single base instead.
        Only the folders that are needed are read.
        """
        cols = [f.split()[0] for f in self.schema.split(",")]
        bases = self._complete(spark, self.base_path, "upto=", -1, upto)
        last = max(bases, default=-1)
        later = list(self._complete(spark, self.path, "batch=", last, upto).values())
        parts = []
        if bases:
            base = self._read(spark, self.base_path, "upto", [bases[last]])
            parts.append(base.select(*cols, F.col("upto").alias("batch")))
        if later:
            df = self._read(spark, self.path, "batch", later)
            if ranges is not None:
                df = df.where(F.col("key_range").isin(*ranges)) if ranges else df.where(F.lit(False))
            parts.append(df.select(*cols, "batch"))
        if not parts:
            return rows_frame(spark, [], self.schema + ", batch bigint")
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def compact(self, spark: SparkSession, key: list[str], upto: int) -> None:
        """Write the latest row per key up to batch ``upto`` as one base, so readers skip older batches.

        Older batch folders stay where they are; they are simply no longer read.
        """
        rows = self.latest(spark, key, upto)
        rows.write.mode("errorifexists").parquet(f"{self.base_path}/upto={upto}/attempt={uuid.uuid4().hex}")

    def latest(self, spark: SparkSession, key: list[str], upto: int | None = None, with_batch: bool = False) -> DataFrame:
        """For every key, the row written by the most recent batch, with that ``batch`` if asked for."""
        rows = self.read_all(spark, upto)
        cols = [c for c in rows.columns if with_batch or c != "batch"]
        return rows.groupBy(*key).agg(F.max_by(F.struct(*cols), "batch").alias("__r")).select("__r.*")
