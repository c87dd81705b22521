"""Sinks that write job results as files a monitoring sender or an operator reads."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import MANY_FILES, settings, ship_package


def _folder(by: list[str], key: tuple) -> str:
    """The folder of one key, named as Spark names partitions."""
    parts = []
    for name, value in zip(by, key, strict=True):
        text = "__HIVE_DEFAULT_PARTITION__" if value in (None, "") else str(value)
        parts.append(name + "=" + re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", text))
    return os.path.join(*parts)


def write_per_key(rows: DataFrame, path: str, by: list[str], form: str) -> None:
    """Write ``rows`` as ``text`` or ``parquet`` into one folder per key ``by``; ``path`` must be new.

    Rows must be dealt over tasks and sorted by the key; each task writes one file per key. For
    every file and folder on a mounted disk, Hadoop starts processes that set its mode, which takes
    far longer than writing a small file. There the tasks write the files themselves: under a
    hidden name first, so a repeated task replaces its files and readers see only complete ones.
    """
    spark = rows.sparkSession
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = hadoop_path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    with settings(spark, MANY_FILES):
        if fs.getScheme() != "file":
            rows.write.mode("errorifexists").partitionBy(*by).format(form).save(path)
            return
        if fs.exists(target):
            raise FileExistsError(path)
        fs.mkdirs(target)
        root = target.toUri().getPath()
        ship_package(spark)

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task = TaskContext.get()
            name = f"part-{task.partitionId():05d}.{'txt' if form == 'text' else form}"
            current = out = None

            def finish() -> None:
                if out:
                    out.close()
                    os.replace(hidden, os.path.join(folder, name))

            for batch in batches:
                keys = list(zip(*[batch[c].to_pylist() for c in by], strict=True))
                data, start = batch.drop_columns(by), 0
                for key, run in groupby(keys):
                    part = data.slice(start, sum(1 for _ in run))
                    start += part.num_rows
                    if key != current:
                        finish()
                        current, folder = key, os.path.join(root, _folder(by, key))
                        os.makedirs(folder, exist_ok=True)
                        hidden = os.path.join(folder, f".{name}.{task.taskAttemptId()}")
                        out = open(hidden, "wb") if form == "text" else pq.ParquetWriter(hidden, data.schema)
                    if form == "text":
                        out.write("".join(f"{line or ''}\n" for line in part[0].to_pylist()).encode())
                    else:
                        out.write_batch(part)
            finish()
            yield pa.RecordBatch.from_arrays([pa.array([0])], ["n"])

        rows.mapInArrow(write, "n long").agg(F.sum("n")).collect()
        fs.create(hadoop_path(target, "_SUCCESS")).close()


def write_lines(lines: DataFrame, path: str, by: str = "host") -> None:
    """One text file per ``by`` value (folder ``by=value``), holding that value's lines.

    Rows are hash-partitioned on the key first, so each key's lines land in one task and one file.
    """
    write_per_key(lines.select(by, "line").repartition(by).sortWithinPartitions(by), path, [by], "text")
