"""Curated tables on plain Parquet: each write is a new version folder, published when complete.

A table folder holds ``v000001``, ``v000002``, ... A version counts once its writer has finished
(Spark's ``_SUCCESS`` marker is present), so a reader always sees the last complete version and
never a half-written one. Versions are listed through Hadoop's file system API, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.sinks import write_per_key


def _fs(spark: SparkSession, path: str):
    """Hadoop file system and path object for a table location."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions of a table, oldest first."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[1:]))
    return sorted(out)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(versions(spark, path))


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The last complete version, or None when the table has none."""
    vs = versions(spark, path)
    if not vs:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/v{vs[-1]:06d}")


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next version of the table and return its number."""
    spark = df.sparkSession
    vs = versions(spark, path)
    fs, p = _fs(spark, path)
    n = (vs[-1] if vs else 0) + 1
    while fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, f"v{n:06d}")):
        n += 1
    if partition_by:
        # contiguous key ranges per task: about one file per key, and a key holding many rows is
        # still split over several tasks by the tie-breaking columns
        ties = [c for c in df.columns if c not in partition_by][:2]
        df = df.repartitionByRange(*partition_by, *ties).sortWithinPartitions(*partition_by)
        write_per_key(df, f"{path}/v{n:06d}", partition_by, "parquet")
    else:
        df.write.mode("errorifexists").parquet(f"{path}/v{n:06d}")
    return n


def merge_by_key(spark: SparkSession, path: str, updates: DataFrame, key: list[str]) -> DataFrame:
    """Upsert: rows of ``updates`` replace stored rows with the same key; other stored rows stay.

    The merged result is written as a new version, so rerunning with the same input gives the
    same table.
    """
    current = read_current(spark, path, updates.schema)
    if current is None:
        merged = updates
    else:
        keys = updates.select(*[F.col(k).alias(f"__k_{k}") for k in key]).distinct()
        cond = None
        for k in key:
            c = current[k].eqNullSafe(keys[f"__k_{k}"])
            cond = c if cond is None else cond & c
        merged = current.join(keys, cond, "left_anti").unionByName(updates)
    write_version(merged, path)
    return read_current(spark, path, updates.schema)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a location is an existing folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a finished folder into place in one file-system rename."""
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


def next_version_path(spark: SparkSession, path: str) -> str:
    """Location the next version of a table would take."""
    vs = versions(spark, path)
    fs, p = _fs(spark, path)
    n = (vs[-1] if vs else 0) + 1
    while fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, f"v{n:06d}")):
        n += 1
    return f"{path}/v{n:06d}"
