"""Files in folders as a table."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import run_dir, ship_package
from fleetlens.sources.literals import rows_frame

ENTRY = "path string, millis long, size long, is_folder boolean"


def _entries(folder: str) -> Iterator[tuple[str, int, int, bool]]:
    """What a folder holds, but for the names that Spark's readers take for hidden."""
    with os.scandir(folder) as found:
        for entry in found:
            if entry.name.startswith(".") or (entry.name.startswith("_") and "=" not in entry.name) or entry.name.endswith("._COPYING_"):
                continue
            try:
                status = entry.stat()
            except FileNotFoundError:
                continue
            yield entry.path, status.st_mtime_ns // 1_000_000, status.st_size, entry.is_dir()


def _list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "millis", "size", "is_folder"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.bool_()]
    entries = (entry for batch in batches for folder in batch["path"].to_pylist() for entry in _entries(folder))
    while rows := list(islice(entries, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def list_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Every file in the folders and below but empty and hidden ones: ``path``, ``modified`` and ``size``.

    Only the listing is read, never a file's content. Tasks list the folders of mounted disks, one
    level after another, and write what they find, so the driver never holds the listing. Other file
    systems are listed by Spark's reader, whose listing passes through the driver.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f) for f in folders]
    if any(p.getFileSystem(conf).getScheme() != "file" for p in paths):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(folders))
        return files.select("path", F.col("modificationTime").alias("modified"), F.col("length").alias("size"))
    ship_package(spark)
    out, level = run_dir(spark, "listing"), 0
    below = rows_frame(spark, [(p.toUri().getPath(),) for p in paths], "path string")
    while level == 0 or not below.isEmpty():
        # a fixed number of tasks: the paths are small, but the folders behind them may not be
        spread = below.repartition(4 * spark.sparkContext.defaultParallelism, "path")
        spread.mapInArrow(_list, ENTRY).write.parquet(f"{out}/level={level}")
        below = spark.read.schema(ENTRY).parquet(f"{out}/level={level}").where("is_folder").select("path")
        level += 1
    files = spark.read.schema(ENTRY).parquet(*[f"{out}/level={i}" for i in range(level)]).where("NOT is_folder AND size > 0")
    return files.select(F.concat(F.lit("file:"), "path").alias("path"), F.timestamp_millis("millis").alias("modified"), "size")
