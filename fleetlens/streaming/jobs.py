"""Streaming operators: each turns a stream of snapshot rows into results kept up to date per batch.

All queries run from a checkpoint, so a stopped query restarts where it left off. Outputs that
are replaced by key go through a :class:`BatchLog`; append-only outputs use the file sink.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import _parse_datatype_string

from fleetlens.functions.text import host_of
from fleetlens.operators import fleet as FL
from fleetlens.operators import logs as LG
from fleetlens.operators import metrics as M
from fleetlens.operators import sessions as S
from fleetlens.session import shared_dir, ship_package
from fleetlens.streaming.blocks import BLOCKS_SCHEMA, LINES_SCHEMA, OUTPUT_SCHEMA, RetainedBlocks
from fleetlens.streaming.runner import prefer_rocksdb, start
from fleetlens.streaming.sinks import BatchLog
from fleetlens.streaming.snapshots import DELTA_SCHEMA, SnapshotDeltas

ERRORS_SCHEMA = "target bigint, messages bigint, errors bigint, error_text string"
ACKS_SCHEMA = ("server_id bigint, success_lines bigint, failure_lines bigint, malformed_lines bigint, "
               "processed bigint, failed bigint, total bigint")
ITEMS_SCHEMA = "server_id bigint, host string, ts timestamp_ntz, key string, value string"
# Measures of a session snapshot that metric definitions may refer to.
SESSION_MEASURES = ("sessions", "blocked", "wait_ms")


def ingest_logs(stream: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append each distinct (run, line) once to a log table, whatever batch repeats it.

    Seen keys live in the state store; late lines are kept, since no watermark drops anything.
    """
    prefer_rocksdb(stream)
    return start(stream.dropDuplicates(LG.LINE_KEY), checkpoint, every=every, path=table)


# Keyed update logs are compacted to one row per key after this many batches.
COMPACT_EVERY = 50


def _keyed_writer(log: BatchLog, key: list[str], compact_every: int | None = None):
    """A ``foreachBatch`` function that writes a batch's updated rows and compacts periodically."""

    def handle(df: DataFrame, batch_id: int) -> None:
        n = COMPACT_EVERY if compact_every is None else compact_every
        log.write(df, batch_id)
        if n and batch_id > 0 and batch_id % n == 0:
            log.compact(df.sparkSession, key, batch_id)

    return handle


def message_errors_stream(stream: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Per-target message and error counts and ordered error texts, updated per batch."""
    prefer_rocksdb(stream)
    lines = stream.where(F.col("severity").isNotNull() & F.col("server_id").isNotNull()).dropDuplicates(LG.LINE_KEY)
    log = BatchLog(out, ERRORS_SCHEMA)
    return start(FL.summarize_errors(lines), checkpoint, every=every, output_mode="update",
                 foreach_batch=_keyed_writer(log, ["target"]))


def ack_summary_stream(stream: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Sender answer counts per host, updated per batch."""
    prefer_rocksdb(stream)
    lines = stream.where(F.col("tool") == "sender").dropDuplicates(LG.LINE_KEY)
    log = BatchLog(out, ACKS_SCHEMA)
    return start(FL.summarize_acks(FL.parse_acks(lines)), checkpoint, every=every, output_mode="update",
                 foreach_batch=_keyed_writer(log, ["server_id"]))


def snapshot_counts(stream: DataFrame) -> DataFrame:
    """Rows, blocked rows and waits per (server, snapshot), kept in state so a split snapshot adds up."""
    b = F.col("blocking_session_id")
    return stream.dropDuplicates(["server_id", "snapshot_ts", "session_id"]).groupBy("server_id", "snapshot_ts").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(b.isNotNull() & (b != 0)).alias("blocked"),
        F.sum("wait_ms").alias("wait_ms"),
    )


def session_items_stream(stream: DataFrame, servers: DataFrame, out: str, checkpoint: str,
                         every: str | None = None) -> StreamingQuery:
    """``mssql.sessions[sessions|blocked]`` items per registered host and snapshot, timed by the snapshot."""
    prefer_rocksdb(stream)
    hosts = servers.select("server_id", host_of("server_name").alias("host"))
    log = BatchLog(out, ITEMS_SCHEMA)

    write = _keyed_writer(log, ["server_id", "ts", "key"])

    def handle(df: DataFrame, batch_id: int) -> None:
        src = df.join(hosts, "server_id").withColumnRenamed("snapshot_ts", "ts")
        items = M.to_items(src, "mssql.sessions[?]", host="host", columns=["sessions", "blocked"], extra=["server_id", "ts"])
        write(items.select("server_id", "host", "ts", "key", "value"), batch_id)

    return start(snapshot_counts(stream), checkpoint, every=every, output_mode="update", foreach_batch=handle)


def snapshot_delta_stream(stream: DataFrame, out: str, checkpoint: str, every: str | None = None, compact_every: int | None = None) -> StreamingQuery:
    """Sessions per snapshot next to the previous snapshot's, with each server's snapshots kept as state.

    A batch reads its own rows and the state of their snapshots, never the stored history, and writes
    the snapshots that changed and the one after each. The state is part of the checkpoint, so a
    replayed batch starts from what it saw the first time.
    """
    prefer_rocksdb(stream)
    ship_package(stream.sparkSession)
    write = _keyed_writer(BatchLog(out, DELTA_SCHEMA), ["server_id", "snapshot_ts"], compact_every)
    rows = stream.select("server_id", "snapshot_ts", "session_id").groupBy("server_id")
    deltas = rows.transformWithState(SnapshotDeltas(), _parse_datatype_string(DELTA_SCHEMA), "Update", "None")
    return start(deltas, checkpoint, every=every, output_mode="update", foreach_batch=write)


class BlockingStream:
    """Rankings of blocking sessions per snapshot, replaced when more of a snapshot's rows arrive.

    Each batch files its rows by the day of their snapshot, then ranks every snapshot it touched on
    all rows that have arrived for it, reading only the days concerned. Rows may come in any order,
    and none is dropped as late.
    """

    KEYS = ["server_id", "snapshot_ts"]
    RAW = "server_id bigint, snapshot_ts timestamp_ntz, session_id int, blocking_session_id int, day int"

    def __init__(self, out: str, rows: str):
        self.rankings = BatchLog(out, S.BLOCKERS_SCHEMA)
        self.touched = BatchLog(out + "_snapshots", "server_id bigint, snapshot_ts timestamp_ntz")
        self.rows = BatchLog(rows, self.RAW, range_key="day", range_width=1)

    def handle(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        day = F.datediff(F.to_date("snapshot_ts"), F.lit("1970-01-01").cast("date"))
        self.rows.write(df.select(*self.KEYS, "session_id", "blocking_session_id", day.alias("day")), batch_id)
        new = df.select(*self.KEYS, day.alias("day")).distinct()
        seen = self.rows.read_keys(spark, new, upto=batch_id).join(new.select(*self.KEYS), self.KEYS, "left_semi")
        seen = seen.dropDuplicates([*self.KEYS, "session_id"])
        self.rankings.write(S.block_leaders(seen.select(*self.KEYS, "session_id", "blocking_session_id")), batch_id)
        # a snapshot may have no blocker left, so its latest batch is kept apart from the rankings
        self.touched.write(new.select(*self.KEYS), batch_id)

    def start(self, stream: DataFrame, checkpoint: str, every: str | None = None) -> StreamingQuery:
        prefer_rocksdb(stream)
        return start(stream.select("server_id", "snapshot_ts", "session_id", "blocking_session_id"), checkpoint,
                     every=every, foreach_batch=self.handle)

    def result(self, spark: SparkSession) -> DataFrame:
        """Every snapshot's ranking by the latest batch that had rows of it."""
        last = self.touched.read_all(spark).groupBy(*self.KEYS).agg(F.max("batch").alias("batch"))
        return self.rankings.read_all(spark).join(last, [*self.KEYS, "batch"], "left_semi").drop("batch")


def reloading_items_stream(stream: DataFrame, servers: DataFrame, definitions: Callable[[], DataFrame], out: str,
                           checkpoint: str, reload_seconds: int = 600, every: str | None = None) -> StreamingQuery:
    """Items per registered host and snapshot, by the metric definitions in use at the snapshot's time.

    ``definitions`` reads the published sets and is called again for each batch; when it fails,
    the sets read before stay in use. Which set a snapshot gets depends on its time alone (see
    :func:`fleetlens.operators.metrics.definition_schedule`), not on the batch it arrives in.
    """
    prefer_rocksdb(stream)
    shared_dir(stream.sparkSession)
    hosts = servers.select("server_id", host_of("server_name").alias("host"))
    write = _keyed_writer(BatchLog(out, ITEMS_SCHEMA), ["server_id", "ts", "key"])
    last_read: list[DataFrame] = []

    def schedule() -> DataFrame:
        try:
            # checkpointed, so that a later failure to read leaves this copy whole
            last_read[:] = [M.definition_schedule(definitions(), SESSION_MEASURES, reload_seconds).checkpoint()]
        except Exception as exc:
            if not last_read:
                raise
            logging.getLogger(__name__).warning("metric definitions not reloaded, the last ones stay in use: %s", exc)
        return last_read[0]

    def handle(df: DataFrame, batch_id: int) -> None:
        counts = df.withColumnRenamed("snapshot_ts", "ts").persist()
        rows = M.with_definitions(counts, schedule()).join(hosts, "server_id")
        value = F.coalesce(*[F.when(F.col("measure") == m, F.col(m)) for m in SESSION_MEASURES]).cast("string")
        write(rows.select("server_id", "host", "ts", F.col("metric_key").alias("key"), value.alias("value")), batch_id)
        counts.unpersist()

    return start(snapshot_counts(stream), checkpoint, every=every, output_mode="update", foreach_batch=handle)


def log_processing_stream(stream: DataFrame, lines_out: str, blocks_out: str, checkpoint: str, max_level: str = "DETAILED",
                          every: str | None = None, compact_every: int | None = None) -> StreamingQuery:
    """Distinct lines with effective levels up to a threshold, and the retained blocks that they change.

    Of a line above the threshold only a retain or flush marker is kept, which still opens or ends a
    block. Each run's lines are streaming state, so a batch reads its own lines and the blocks that they
    belong to, in whatever order lines arrive. Lines without a number have no place in a run and are left out.
    """
    prefer_rocksdb(stream)
    ship_package(stream.sparkSession)
    lines_log = BatchLog(lines_out, LINES_SCHEMA)
    write_blocks = _keyed_writer(BatchLog(blocks_out, BLOCKS_SCHEMA), ["run_id", "start_seq"], compact_every)

    def handle(df: DataFrame, batch_id: int) -> None:
        # both outputs come from one pass over the state
        df = df.persist()
        lines_log.write(df.where("line is not null").select("run_id", "line.*"), batch_id)
        write_blocks(df.where("block is not null").select("run_id", "block.*"), batch_id)
        df.unpersist()

    shown = LG.up_to(max_level)
    lines = stream.where("seq is not null").withColumn("level", LG.infer_level(F.col("level"), F.col("message")))
    lines = lines.where(shown | F.col("is_retain") | F.col("is_flush")).select(
        "run_id", "seq", "ts", "level", F.when(shown, F.col("message")).alias("message"), "is_retain", "is_flush",
        F.when(shown, F.coalesce("message", F.lit(""))).alias("text"))
    changes = lines.groupBy("run_id").transformWithState(RetainedBlocks(), _parse_datatype_string(OUTPUT_SCHEMA), "Update", "None")
    return start(changes, checkpoint, every=every, output_mode="update", foreach_batch=handle)


def current_blocks(spark: SparkSession, blocks_out: str) -> DataFrame:
    """Blocks with text of every run, each as it was last put out."""
    return BatchLog(blocks_out, BLOCKS_SCHEMA).latest(spark, ["run_id", "start_seq"]).where("line_count > 0")


def kept_lines(spark: SparkSession, lines_out: str, max_level: str = "DETAILED") -> DataFrame:
    """Lines of a log-processing stream at or below the threshold level."""
    return BatchLog(lines_out, LINES_SCHEMA).read_all(spark).drop("batch").where(LG.up_to(max_level))
