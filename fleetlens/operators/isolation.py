"""Fleet queries and user-written checks in which a failing target costs its own result only."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.fleet import fanout
from fleetlens.operators.ordering import number_within
from fleetlens.session import run_dir, ship_package
from fleetlens.sources.literals import rows_frame

# longest error text that is kept
ERROR_CHARS = 500


def error_text(error: BaseException) -> str:
    """One line that says what went wrong: the error's first line, or its type if it has none."""
    lines = str(error).strip().splitlines()
    return (lines[0] if lines else type(error).__name__)[:ERROR_CHARS]


def isolated_fanout(targets: DataFrame, data: DataFrame, query: Callable[[DataFrame], DataFrame],
                    key: str = "server_id", target: str = "target") -> tuple[DataFrame, DataFrame]:
    """Run any per-target query on all targets and keep the rows of every target on which it works.

    Returns the tagged rows, as :func:`fleetlens.operators.fleet.fanout` does, and ``target`` with
    ``error`` for each target on which the query fails while it runs, for whatever reason.

    All targets share one job. If it fails, the targets are halved and each half is run again until
    the failing ones stand alone, so ``k`` of ``n`` targets cost about ``2 k log2(n)`` jobs and none
    costs a single one. Targets are halved in the order of their keys, so each job reads a range of
    them. A query that cannot even be planned fails on every target alike, and is not run again.
    """
    spark = targets.sparkSession
    numbered = number_within(targets.select(F.lit(0).alias("fleet"), key).where(F.col(key).isNotNull()).distinct(), ["fleet"], [F.col(key)], "place")
    done, failed, todo = [], [], [(1, numbered.count())]
    while todo:
        first, last = todo.pop()
        own = numbered.where(F.col("place").between(first, last))
        rows = data
        if failed or done or todo:
            low, high = own.agg(F.min(key), F.max(key)).first()
            rows = data.where(F.col(key).between(low, high))
        try:
            path = run_dir(spark, "fanout")
            out = fanout(own, rows, query, key, target)
            out.write.parquet(path)
            done.append(spark.read.schema(out.schema).parquet(path))
        except AnalysisException as error:
            failed.append(own.select(F.col(key).alias(target), F.lit(error_text(error)).alias("error")))
        except PySparkException as error:
            if first < last:
                middle = (first + last) // 2
                todo += [(middle + 1, last), (first, middle)]
            else:
                failed.append(own.select(F.col(key).alias(target), F.lit(error_text(error)).alias("error")))
    kind = targets.schema[key].dataType.simpleString()
    errors = rows_frame(spark, [], f"{target} {kind}, error string")
    for part in failed:
        errors = errors.unionByName(part)
    results = done[0] if done else rows_frame(spark, [], f"{target} {kind}")
    for part in done[1:]:
        results = results.unionByName(part)
    return results, errors


@dataclass(frozen=True)
class Check:
    """User code that looks at one target's rows and returns a whole number or None, or raises any error.

    ``rows`` has the target's key and whatever columns the code needs. ``code`` gets an iterator of
    dictionaries, one per row of the target, and none if it has no rows.
    """

    name: str
    rows: DataFrame
    code: Callable[[Iterator[dict[str, Any]]], int | None]


def run_checks(targets: DataFrame, checks: Sequence[Check], key: str = "server_id") -> DataFrame:
    """Run every check on every target: key, ``check_name``, ``status``, ``value`` and ``error``.

    ``status`` is ``ok``, or ``failed`` with a text if the code raised an error or returned anything but
    a whole number. Each row depends on its target's rows alone. A target's rows are streamed to the
    code in no fixed order, so its size does not matter for memory. Targets of one check are spread
    over tasks; code that ends its Python process altogether still ends the job.
    """
    ship_package(targets.sparkSession)
    if not checks:
        return rows_frame(targets.sparkSession, [], f"{key} {targets.schema[key].dataType.simpleString()}, check_name string, status string, value bigint, error string")
    out = None
    for check in checks:
        fields = F.struct(*[F.col(c) for c in check.rows.columns if c != key] or [F.lit(None).cast("int").alias("none")])
        rows = check.rows.join(targets.select(key), key, "left_semi").select(key, F.lit(1).alias("is_row"), fields.alias("fields"))
        # one row of each target's own comes first, so that targets without rows are checked too
        every = targets.select(key).distinct().select(key, F.lit(0).alias("is_row"), F.lit(None).cast(rows.schema["fields"].dataType).alias("fields"))
        x = every.unionByName(rows).repartition(key).sortWithinPartitions(key, "is_row")
        found = x.mapInArrow(_runner(check.code, key), f"{key} {x.schema[key].dataType.simpleString()}, value bigint, error string")
        status = F.when(F.col("error").isNull(), "ok").otherwise("failed")
        found = found.select(key, F.lit(check.name).alias("check_name"), status.alias("status"), "value", "error")
        out = found if out is None else out.unionByName(found)
    return out


def _runner(code: Callable[[Iterator[dict[str, Any]]], int | None], key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def one(rows: Iterator[dict[str, Any]]) -> tuple[int | None, str | None]:
        try:
            value = code(rows)
            if value is not None and (isinstance(value, bool) or not isinstance(value, int) or not -(1 << 63) <= value < 1 << 63):
                raise TypeError(f"a check returns a whole number or None, not {value!r:.100}")
            return value, None
        except (Exception, SystemExit) as error:
            return None, f"{type(error).__name__}: {error_text(error)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def rows() -> Iterator[dict[str, Any]]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(key).type
                yield from batch.to_pylist()

        def give(found: list[tuple]) -> pa.RecordBatch:
            keys, values, errors = zip(*found, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(values, pa.int64()), pa.array(errors, pa.string())], [key, "value", "error"])

        found: list[tuple] = []
        for target, own in groupby(rows(), key=lambda r: r[key]):
            next(own)
            found.append((target, *one(r["fields"] for r in own)))
            if len(found) >= 1000:
                yield give(found)
                found = []
        if found:
            yield give(found)

    return run
