"""Table copies between snapshot folders, and SQL applied to a copy afterwards."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources import curated
from fleetlens.sources.literals import rows_frame
from fleetlens.sources.tables import read_table

COPY_SCHEMA = "table_name string, source_rows bigint, dest_rows bigint, action string"
SCRIPT_SCHEMA = "script_name string, status string, rows_after bigint"


def _same_place(a: str, b: str) -> bool:
    return os.path.normpath(a.rstrip("/")) == os.path.normpath(b.rstrip("/"))


def copy_tables(spark: SparkSession, src: str, dst: str, tables: Sequence[str], replace: bool = False,
                backup_to: str | None = None, dry_run: bool = False) -> DataFrame:
    """Copy tables from one snapshot folder to a destination of curated tables.

    A table already at the destination is left alone unless ``replace``; with ``backup_to`` its
    current version is first copied there. Each copy is written to a staging folder, its rows
    counted against the rows read, and only then renamed into place, so readers never see a
    half-written table. A dry run reads and counts but writes nothing. Copying a folder onto
    itself is refused.
    """
    if _same_place(src, dst):
        raise ValueError("destination is the source")
    out = []
    for name in tables:
        target = os.path.join(dst, name)
        df = read_table(spark, src, name)
        present = curated.exists(spark, target)
        if present and not replace:
            out.append((name, None, None, "exists"))
            continue
        if dry_run:
            out.append((name, df.count(), None, "would copy"))
            continue
        if present and backup_to:
            curated.write_version(curated.read_current(spark, target), os.path.join(backup_to, name))
        obs = Observation(f"copy_{name}_{uuid.uuid4().hex[:8]}")
        staging = os.path.join(dst, f"_staging_{name}_{uuid.uuid4().hex}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(staging)
        source_rows = int(obs.get["rows"])
        dest_rows = spark.read.parquet(staging).count()
        if dest_rows != source_rows:
            raise RuntimeError(f"{name}: wrote {dest_rows} rows of {source_rows}; destination left unchanged")
        if not curated.rename(spark, staging, curated.next_version_path(spark, target)):
            raise RuntimeError(f"{name}: could not publish the copy")
        out.append((name, source_rows, dest_rows, "copied"))
    return rows_frame(spark, out, COPY_SCHEMA)


@dataclass(frozen=True)
class PostScript:
    """A script applied after a copy: its result replaces ``table`` in the copy."""

    name: str
    table: str
    sql: str


def apply_post_sql(spark: SparkSession, copy_root: str, tables: Sequence[str], scripts: Sequence[PostScript],
                   on_error: str = "SkipErrors") -> DataFrame:
    """Run scripts in name order over the copied tables, each replacing its target table.

    Under ``SkipErrors`` a failing script is recorded and the next one runs; under ``StopOnError``
    the scripts after a failure are marked ``not run``. Only the copy changes.
    """
    if on_error not in ("SkipErrors", "StopOnError"):
        raise ValueError(f"unknown error policy: {on_error}")
    out, stopped = [], False
    for s in sorted(scripts, key=lambda x: x.name):
        if stopped:
            out.append((s.name, "not run", None))
            continue
        for t in tables:
            curated.read_current(spark, os.path.join(copy_root, t)).createOrReplaceTempView(t)
        try:
            result = spark.sql(s.sql)
            curated.write_version(result, os.path.join(copy_root, s.table))
            out.append((s.name, "ok", curated.read_current(spark, os.path.join(copy_root, s.table)).count()))
        except PySparkException:
            out.append((s.name, "failed", None))
            stopped = on_error == "StopOnError"
    return rows_frame(spark, out, SCRIPT_SCHEMA)
