"""Streaming jobs over the snapshot tables: each runs its stream over all available files and
returns the final result, which equals the batch job on the same tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans import fleet
from fleetlens.session import run_dir
from fleetlens.sources.tables import SCHEMAS, read_stream, read_table
from fleetlens.streaming import jobs as J
from fleetlens.streaming.sinks import BatchLog


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return base, os.path.join(base, "checkpoint")


def op_logs_ingest(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Tool log lines ingested as a stream into a log table, each line once."""
    base, ck = _dirs(spark, "op_logs_ingest")
    table = os.path.join(base, "op_logs")
    J.ingest_logs(read_stream(spark, root, "op_logs", max_files), table, ck).awaitTermination()
    return spark.read.schema(SCHEMAS["op_logs"]).parquet(table)


def message_errors_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Per-target message and error counts kept up to date from the log stream."""
    base, ck = _dirs(spark, "message_errors_stream")
    out = os.path.join(base, "errors")
    J.message_errors_stream(read_stream(spark, root, "op_logs", max_files), out, ck).awaitTermination()
    return BatchLog(out, J.ERRORS_SCHEMA).latest(spark, ["target"])


def ack_summary_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Sender answer counts per host kept up to date from the log stream."""
    base, ck = _dirs(spark, "ack_summary_stream")
    out = os.path.join(base, "acks")
    J.ack_summary_stream(read_stream(spark, root, "op_logs", max_files), out, ck).awaitTermination()
    return BatchLog(out, J.ACKS_SCHEMA).latest(spark, ["server_id"])


def metric_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Timed session items per registered host for every snapshot arriving in the stream."""
    base, ck = _dirs(spark, "metric_stream")
    out = os.path.join(base, "items")
    servers = read_table(spark, root, "fleet_servers")
    J.session_items_stream(read_stream(spark, root, "session_snapshots", max_files), servers, out, ck).awaitTermination()
    return BatchLog(out, J.ITEMS_SCHEMA).latest(spark, ["server_id", "ts", "key"]).select("host", "ts", "key", "value")


def metric_snapshot(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Sessions per snapshot compared with the previous snapshot, which is kept as streaming state."""
    base, ck = _dirs(spark, "metric_snapshot")
    out = os.path.join(base, "delta")
    J.snapshot_delta_stream(read_stream(spark, root, "session_snapshots", max_files), out, ck).awaitTermination()
    return BatchLog(out, J.DELTA_SCHEMA).latest(spark, ["server_id", "snapshot_ts"])


def blocking_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Blocking rankings per snapshot, each on all rows that arrived for it."""
    base, ck = _dirs(spark, "blocking_stream")
    job = J.BlockingStream(os.path.join(base, "rankings"), os.path.join(base, "rows"))
    job.start(read_stream(spark, root, "session_snapshots", max_files), ck).awaitTermination()
    return job.result(spark)


def metric_stream_reload(spark: SparkSession, root: str, max_files: int | None = None, reload_seconds: int = 600) -> DataFrame:
    """Timed session items by the metric definitions in use at each snapshot, reloaded on a period."""
    base, ck = _dirs(spark, "metric_stream_reload")
    out = os.path.join(base, "items")
    J.reloading_items_stream(read_stream(spark, root, "session_snapshots", max_files), read_table(spark, root, "fleet_servers"),
                             lambda: read_table(spark, root, "metric_definitions"), out, ck, reload_seconds).awaitTermination()
    return BatchLog(out, J.ITEMS_SCHEMA).latest(spark, ["server_id", "ts", "key"]).select("host", "ts", "key", "value")


def log_processing(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Tool logs streamed: levels inferred, lines kept up to DETAILED, retained lines merged into blocks."""
    base, ck = _dirs(spark, "log_processing")
    lines_out, blocks_out = os.path.join(base, "lines"), os.path.join(base, "blocks")
    J.log_processing_stream(read_stream(spark, root, "op_logs", max_files), lines_out, blocks_out, ck).awaitTermination()
    return J.current_blocks(spark, blocks_out)


# SQL statements of the final results: each stream ends equal to its batch job.
OP_LOGS_INGEST_SQL = "SELECT DISTINCT ON (run_id, seq) * FROM op_logs"
MESSAGE_ERRORS_STREAM_SQL = fleet.MESSAGE_ERRORS_SQL
ACK_SUMMARY_STREAM_SQL = fleet.ACK_SUMMARY_SQL
BLOCKING_STREAM_SQL = fleet.BLOCK_LEADERS_SQL

_SNAPSHOT_COUNTS_CTE = """
s AS (SELECT DISTINCT ON (server_id, snapshot_ts, session_id) * FROM session_snapshots),
c AS (SELECT server_id, snapshot_ts, count(*) AS sessions,
             count(*) FILTER (WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0) AS blocked,
             CAST(sum(wait_ms) AS BIGINT) AS wait_ms
      FROM s GROUP BY ALL)
"""

METRIC_STREAM_SQL = "WITH " + _SNAPSHOT_COUNTS_CTE + """
SELECT replace(trim(f.server_name), chr(92), ' ') AS host, c.snapshot_ts AS ts, 'mssql.sessions[sessions]' AS key,
       CAST(c.sessions AS VARCHAR) AS value
FROM c JOIN fleet_servers f ON c.server_id = f.server_id
UNION ALL
SELECT replace(trim(f.server_name), chr(92), ' '), c.snapshot_ts, 'mssql.sessions[blocked]',
       CASE WHEN c.blocked = 0 THEN '0' ELSE CAST(c.blocked AS VARCHAR) END
FROM c JOIN fleet_servers f ON c.server_id = f.server_id
"""

METRIC_SNAPSHOT_SQL = "WITH " + _SNAPSHOT_COUNTS_CTE + """
SELECT server_id, snapshot_ts, sessions,
       lag(sessions) OVER (PARTITION BY server_id ORDER BY snapshot_ts) AS previous_sessions,
       sessions - lag(sessions) OVER (PARTITION BY server_id ORDER BY snapshot_ts) AS delta
FROM c
"""

METRIC_STREAM_RELOAD_SQL = "WITH " + _SNAPSHOT_COUNTS_CTE + """,
d AS (SELECT DISTINCT * FROM metric_definitions),
p AS (SELECT published_at, bool_and(coalesce(measure IN ('sessions', 'blocked', 'wait_ms'), false))
                           AND count(*) = count(DISTINCT lower(metric_key)) AS good FROM d GROUP BY 1),
l AS (SELECT *, lead(published_at) OVER (ORDER BY published_at) AS next_published,
             time_bucket(INTERVAL 10 MINUTES, published_at - INTERVAL 1 MICROSECOND) + INTERVAL 10 MINUTES AS loaded_at FROM p),
u AS (SELECT published_at, loaded_at, lead(loaded_at) OVER (ORDER BY loaded_at) AS replaced_at FROM l
      WHERE good AND (next_published IS NULL OR next_published > loaded_at))
SELECT replace(trim(f.server_name), chr(92), ' ') AS host, c.snapshot_ts AS ts, d.metric_key AS key,
       CAST(CASE d.measure WHEN 'sessions' THEN sessions WHEN 'blocked' THEN blocked ELSE wait_ms END AS VARCHAR) AS value
FROM c JOIN fleet_servers f ON c.server_id = f.server_id
JOIN u ON c.snapshot_ts >= u.loaded_at AND (u.replaced_at IS NULL OR c.snapshot_ts < u.replaced_at)
JOIN d ON d.published_at = u.published_at
"""
