"""SQL sources: one query from text or a file, and a list of statements run one after another."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.literals import rows_frame
from fleetlens.sources.tables import read_table

STATUS_SCHEMA = "result_index int, ok boolean, row_count bigint, error string"


def register_tables(spark: SparkSession, root: str, names: Sequence[str]) -> None:
    """Expose snapshot tables to SQL as temporary views under their own names."""
    for n in names:
        read_table(spark, root, n).createOrReplaceTempView(n)


def query(spark: SparkSession, sql: str | None = None, file: str | None = None, args: Mapping | None = None) -> DataFrame:
    """Run SQL text or the SQL in a file; the file wins over the text, and empty SQL is an error."""
    if file:
        text = "\n".join(r.value for r in spark.read.text(file).collect())
    else:
        text = sql or ""
    if not text.strip():
        raise ValueError("no SQL to run")
    return spark.sql(text, args=dict(args) if args else None)


def query_many(spark: SparkSession, statements: Sequence[str]) -> tuple[DataFrame, list[DataFrame | None]]:
    """Run statements in order, keeping every result separate and going on past failures.

    Each result is counted as it runs, so both analysis and run-time errors stay with their
    statement. Returns a status frame and the results (None where a statement failed).
    """
    status, results = [], []
    for i, stmt in enumerate(statements):
        try:
            df = spark.sql(stmt)
            n = df.count()
            status.append((i, True, n, None))
            results.append(df)
        except PySparkException as exc:
            status.append((i, False, None, str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__))
            results.append(None)
    return rows_frame(spark, status, STATUS_SCHEMA), results


def jdbc_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Run a query on a database server through JDBC and return its rows as a DataFrame.

    With a numeric ``partition_column`` and its bounds the read is split into ``num_partitions``
    ranges read in parallel; the bounds only shape the ranges, no row is left out. The SQL is
    the server's own dialect and is sent unchanged as a derived table.
    """
    if not sql or not sql.strip():
        raise ValueError("no SQL to run")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({sql}) AS q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("a partitioned read needs lower and upper bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    return reader.load()


def fanout_jdbc(spark: SparkSession, targets: Sequence[tuple[str, str]], sql: str,
                properties: Mapping[str, str] | None = None) -> tuple[DataFrame | None, DataFrame]:
    """Run one query on many servers given as ``(target, url)`` pairs; keep each row's origin.

    A target that cannot be reached or analysed becomes a failed status row and the others go
    on; a lone target's failure is raised. Returns the tagged union of results and the statuses.
    """
    from pyspark.sql import functions as F

    results, status = [], []
    for name, url in targets:
        try:
            df = jdbc_query(spark, url, sql, properties).withColumn("target", F.lit(name))
            df.schema
            results.append(df)
            status.append((name, "ok", None))
        except Exception as exc:
            if len(targets) == 1:
                raise
            status.append((name, "failed", str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__))
    union = None
    for df in results:
        union = df if union is None else union.unionByName(df, allowMissingColumns=True)
    return union, rows_frame(spark, status, "target string, status string, error string")
