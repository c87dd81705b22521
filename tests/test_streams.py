"""Streams equal the batch jobs on the same tables, across many batches and after a restart."""

import datetime
import os
import random

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from fleetlens.operators import logs as LG
from fleetlens.plans import fleet, logs, streams
from fleetlens.sources.tables import SCHEMAS, read_stream, read_table
from fleetlens.streaming import jobs as J
from fleetlens.streaming.blocks import PAGE, RetainedBlocks
from fleetlens.streaming.sinks import BatchLog
from tests.oracle import rows_of_spark


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


@pytest.fixture(scope="module")
def chunked(spark, sf001, tmp_path_factory):
    """The sf0.01 tables with op_logs and session_snapshots split into five files each."""
    root = str(tmp_path_factory.mktemp("chunked"))
    read_table(spark, sf001, "op_logs").repartition(5).write.parquet(os.path.join(root, "op_logs.parquet"))
    # snapshots arrive in time order, five files written one after another; a file boundary
    # may fall inside a snapshot, so some snapshots are split across batches
    snaps = read_table(spark, sf001, "session_snapshots")
    w = Window.orderBy("snapshot_ts", "session_id", "server_id")
    n = snaps.count()
    ranked = snaps.withColumn("__chunk", F.floor((F.row_number().over(w) - 1) * 5 / n)).persist()
    for c in range(5):
        ranked.where(F.col("__chunk") == c).drop("__chunk").coalesce(1).write.mode("append").parquet(
            os.path.join(root, "session_snapshots.parquet"))
    for name in ("fleet_servers", "metric_definitions"):
        read_table(spark, sf001, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_ingest_keeps_each_line_once(spark, chunked):
    out = streams.op_logs_ingest(spark, chunked, max_files=1)
    want = read_table(spark, chunked, "op_logs").dropDuplicates(["run_id", "seq"])
    _same(out, want)


def test_message_errors_stream_equals_batch(spark, chunked):
    _same(streams.message_errors_stream(spark, chunked, max_files=1), fleet.message_errors(spark, chunked))


def test_ack_summary_stream_equals_batch(spark, chunked):
    _same(streams.ack_summary_stream(spark, chunked, max_files=1), fleet.ack_summary(spark, chunked))


def test_blocking_stream_equals_batch(spark, chunked):
    _same(streams.blocking_stream(spark, chunked, max_files=1), fleet.block_leaders(spark, chunked))


def test_metric_snapshot_equals_batch(spark, chunked):
    got = streams.metric_snapshot(spark, chunked, max_files=1)
    s = read_table(spark, chunked, "session_snapshots").dropDuplicates(["server_id", "snapshot_ts", "session_id"])
    counts = s.groupBy("server_id", "snapshot_ts").agg(F.count(F.lit(1)).alias("sessions"))
    prev = F.lag("sessions").over(Window.partitionBy("server_id").orderBy("snapshot_ts"))
    want = counts.select("server_id", "snapshot_ts", "sessions", prev.alias("previous_sessions"),
                         (F.col("sessions") - prev).alias("delta"))
    _same(got, want)


def test_metric_stream_gives_one_pair_per_snapshot(spark, chunked):
    got = streams.metric_stream(spark, chunked, max_files=1)
    snaps = read_table(spark, chunked, "session_snapshots").join(
        read_table(spark, chunked, "fleet_servers").select("server_id"), "server_id", "left_semi"
    ).select("server_id", "snapshot_ts").distinct().count()
    assert got.count() == 2 * snaps


def test_log_processing_blocks_equal_batch(spark, chunked, tmp_path):
    lines = read_table(spark, chunked, "op_logs").dropDuplicates(["run_id", "seq"]).withColumn(
        "level", LG.infer_level(F.col("level"), F.col("message")))
    _same(streams.log_processing(spark, chunked, max_files=1), LG.log_blocks(
        lines, F.col("level").isin("PROGRESS", "DETAILED")).where("line_count > 0"))
    out = [str(tmp_path / n) for n in ("lines", "blocks", "ck")]
    J.log_processing_stream(read_stream(spark, chunked, "op_logs", 2), *out, max_level="VERBOSE").awaitTermination()
    _same(J.current_blocks(spark, out[1]), logs.log_blocks(spark, chunked))
    assert J.kept_lines(spark, out[0], "PROGRESS").count() == lines.where("level = 'PROGRESS'").count()


class _State:
    """State of one key, held in memory."""

    def __init__(self):
        self.values, self.reads = {}, []

    def getValueState(self, *_):
        return self

    getMapState = getValueState

    def exists(self):
        return None in self.values

    def get(self):
        return self.values[None]

    def update(self, value):
        self.values[None] = value

    def getValue(self, key):
        self.reads.append(key[0])
        return self.values[key]

    def updateValue(self, key, value):
        self.values[key] = value


def _blocks_in_order(lines):
    """Blocks of a run's lines by one pass in the order of the lines."""
    found, block = [], None
    for seq in sorted(lines):
        text, retain, flush = lines[seq]
        if block is None and retain and not flush:
            block = [seq, seq, [], False]
        if block is not None:
            block[1], block[3] = seq, flush
            block[2] += [] if text is None else [text]
            if flush:
                found.append(block)
                block = None
    return {b[0]: (b[1], "\n".join(b[2]), b[3]) for b in [*found, *([block] if block else [])]}


def test_blocks_in_any_arrival_order():
    """Log lines made up for the test; late markers open, end, join and split blocks that were put out before."""
    for seed in range(60):
        draw = random.Random(seed)
        lines = {i * draw.choice([1, 1, 9]): (draw.choice([None, f"l{i}"]), draw.random() < 0.1, draw.random() < 0.08) for i in range(300)}
        order = draw.sample(sorted(lines), len(lines))
        job, put_out, once = RetainedBlocks(), {}, []
        job.init(_State())
        for part in range(0, len(order), 40):
            # some lines of the batch before come again
            batch = [Row(seq=i, ts=None, level=None, message=None, text=lines[i][0], is_retain=lines[i][1], is_flush=lines[i][2]) for i in order[max(0, part - 9) : part + 40]]
            for row in job.handleInputRows((7,), iter(batch), None):
                if row.line:
                    once.append(row.line.seq)
                else:
                    put_out[row.block.start_seq] = row.block
            now = {k: (b.end_seq, b.text, b.complete) for k, b in put_out.items() if b.end_seq is not None}
            assert now == _blocks_in_order({i: lines[i] for i in order[: part + 40]})
        assert sorted(once) == sorted(lines)


def test_a_new_line_opens_only_its_own_block():
    """A run of 100 finished blocks, made up for the test."""
    line = lambda i: Row(seq=i, ts=None, level=None, message="m", text="m", is_retain=i % 1000 == 0, is_flush=i % 1000 == 500)
    job, state = RetainedBlocks(), _State()
    job.init(state)
    assert len([r for r in job.handleInputRows((1,), map(line, range(0, 100_000, 50)), None) if r.block]) == 100
    state.reads.clear()
    changed = [r.block for r in job.handleInputRows((1,), iter([line(42_001)]), None) if r.block]
    assert [(b.start_seq, b.end_seq, b.line_count) for b in changed] == [(42_000, 42_500, 12)]
    assert {p * PAGE // 1000 for p in state.reads} <= {41, 42}


def test_markers_above_the_threshold_still_open_and_end_blocks(spark):
    """Log lines made up for the test."""
    rows = [(1, 1, "DEBUG", "open", True, False), (1, 2, "PROGRESS", "in", False, False), (1, 3, "DEBUG", "end", False, True),
            (1, 4, "PROGRESS", "out", False, False), (1, 5, "DEBUG", "alone", True, False)]
    lines = spark.createDataFrame(rows, "run_id bigint, seq bigint, level string, message string, is_retain boolean, is_flush boolean")
    got = LG.log_blocks(lines.withColumn("ts", F.lit(None).cast("timestamp_ntz")), LG.up_to("DETAILED")).orderBy("start_seq").collect()
    assert [(r.start_seq, r.end_seq, r.line_count, r.text, r.complete) for r in got] == [(1, 3, 1, "in", True), (5, 5, 0, "", False)]


def test_definitions_that_cannot_be_read_leave_the_last_ones_in_use(spark, chunked, sf001, tmp_path):
    reads = []

    def definitions():
        reads.append(1)
        if len(reads) > 1:
            raise OSError("made up for the test")
        return read_table(spark, sf001, "metric_definitions")

    out = str(tmp_path / "out")
    J.reloading_items_stream(read_stream(spark, chunked, "session_snapshots", 1), read_table(spark, chunked, "fleet_servers"),
                             definitions, out, str(tmp_path / "ck")).awaitTermination()
    got = BatchLog(out, J.ITEMS_SCHEMA).latest(spark, ["server_id", "ts", "key"]).select("host", "ts", "key", "value")
    assert len(reads) > 1
    _same(got, streams.metric_stream_reload(spark, sf001))


def test_a_batch_writes_only_deltas_that_changed(spark, tmp_path):
    """Four snapshots of one server, then more sessions for the second."""
    src, out = str(tmp_path / "in"), str(tmp_path / "delta")
    for session, hours in ((1, [1, 2, 3, 4]), (2, [2])):
        rows = [(7, datetime.datetime(2026, 1, 1, h), session, 0, "", None, 0, "", "", "") for h in hours]
        spark.createDataFrame(rows, SCHEMAS["session_snapshots"]).write.mode("append").parquet(src + "/session_snapshots.parquet")
        J.snapshot_delta_stream(read_stream(spark, src, "session_snapshots"), out, str(tmp_path / "ck")).awaitTermination()
    log = BatchLog(out, J.DELTA_SCHEMA).read_all(spark)
    second = log.groupBy("batch").agg(F.sort_array(F.collect_list(F.hour("snapshot_ts"))).alias("h")).orderBy("batch").collect()
    assert [r.h for r in second if r.h] == [[1, 2, 3, 4], [2, 3]]


def test_snapshot_deltas_in_any_arrival_order(spark, sf001, tmp_path):
    """Rows come in four files, newer snapshots first, with a restart after each file and some rows twice."""
    snaps = read_table(spark, sf001, "session_snapshots").where("server_id < 12")
    w = Window.orderBy(F.desc("snapshot_ts"), "session_id")
    ranked = snaps.withColumn("part", F.ntile(4).over(w)).persist()
    src, out = str(tmp_path / "in"), str(tmp_path / "delta")
    for part in range(1, 5):
        new = ranked.where(F.col("part").isin(part, part - 1) & ((F.col("part") == part) | (F.col("session_id") % 3 == 0)))
        new.drop("part").coalesce(1).write.mode("append").parquet(os.path.join(src, "session_snapshots.parquet"))
        J.snapshot_delta_stream(read_stream(spark, src, "session_snapshots"), out, str(tmp_path / "ck")).awaitTermination()
    got = BatchLog(out, J.DELTA_SCHEMA).latest(spark, ["server_id", "snapshot_ts"])
    _same(got, streams.metric_snapshot(spark, src))
    counts = snaps.dropDuplicates(["server_id", "snapshot_ts", "session_id"]).groupBy("server_id", "snapshot_ts").count()
    assert got.join(counts, ["server_id", "snapshot_ts"]).where("sessions = count").count() == counts.count() == got.count()


def test_restart_resumes_without_loss_or_double_counting(spark, sf001, tmp_path):
    src = str(tmp_path / "in")
    lines = read_table(spark, sf001, "op_logs").repartition(4)
    parts = lines.randomSplit([1.0, 1.0], seed=7)
    # the second half repeats some lines of the first, as a collector resending would
    parts[0].write.parquet(os.path.join(src, "op_logs.parquet"))
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    J.message_errors_stream(read_stream(spark, src, "op_logs"), out, ck).awaitTermination()
    parts[1].unionByName(parts[0].limit(50)).write.mode("append").parquet(os.path.join(src, "op_logs.parquet"))
    J.message_errors_stream(read_stream(spark, src, "op_logs"), out, ck).awaitTermination()
    got = BatchLog(out, J.ERRORS_SCHEMA).latest(spark, ["target"])
    _same(got, fleet.message_errors(spark, src))


def test_blocking_and_snapshot_streams_resume_after_restart(spark, sf001, tmp_path):
    snaps = read_table(spark, sf001, "session_snapshots")
    w = Window.orderBy("snapshot_ts", "session_id", "server_id")
    n = snaps.count()
    ranked = snaps.withColumn("__half", F.floor((F.row_number().over(w) - 1) * 2 / n)).persist()
    src = str(tmp_path / "in")
    path = os.path.join(src, "session_snapshots.parquet")
    out = {k: str(tmp_path / k) for k in ("rank", "rows", "ck1", "delta", "ck2")}
    job = J.BlockingStream(out["rank"], out["rows"])
    for half in (0, 1):
        ranked.where(F.col("__half") == half).drop("__half").write.mode("append").parquet(path)
        job.start(read_stream(spark, src, "session_snapshots"), out["ck1"]).awaitTermination()
        J.snapshot_delta_stream(read_stream(spark, src, "session_snapshots"), out["delta"], out["ck2"]).awaitTermination()
    _same(job.result(spark), fleet.block_leaders(spark, src))
    got = BatchLog(out["delta"], J.DELTA_SCHEMA).latest(spark, ["server_id", "snapshot_ts"])
    assert got.count() == snaps.select("server_id", "snapshot_ts").distinct().count()


def test_compacted_log_reads_like_the_full_log(spark, tmp_path):
    log = BatchLog(str(tmp_path / "log"), "k bigint, v bigint")
    for b, rows in enumerate([[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 21)]]):
        log.write(spark.createDataFrame(rows, "k bigint, v bigint"), b)
        if b == 2:
            before = sorted(map(tuple, log.latest(spark, ["k"]).collect()))
            log.compact(spark, ["k"], 2)
            assert sorted(map(tuple, log.latest(spark, ["k"]).collect())) == before
    assert sorted(map(tuple, log.latest(spark, ["k"]).collect())) == [(1, 11), (2, 21), (3, 30)]
    assert sorted(map(tuple, log.latest(spark, ["k"], upto=1).collect())) == [(1, 11), (2, 20)]


def test_snapshot_deltas_with_frequent_compaction(spark, chunked, tmp_path):
    base = str(tmp_path)
    J.snapshot_delta_stream(read_stream(spark, chunked, "session_snapshots", 1), base + "/delta", base + "/ck", compact_every=2).awaitTermination()
    got = BatchLog(base + "/delta", J.DELTA_SCHEMA).latest(spark, ["server_id", "snapshot_ts"])
    assert os.path.isdir(base + "/delta_base")
    _same(got, streams.metric_snapshot(spark, chunked, max_files=1))


def test_count_streams_equal_batch_with_frequent_compaction(spark, chunked, monkeypatch):
    monkeypatch.setattr(J, "COMPACT_EVERY", 2)
    _same(streams.message_errors_stream(spark, chunked, max_files=1), fleet.message_errors(spark, chunked))
    _same(streams.ack_summary_stream(spark, chunked, max_files=1), fleet.ack_summary(spark, chunked))


def test_blocking_rankings_in_any_arrival_order(spark, sf001, tmp_path):
    """Rows of a snapshot come in five files, newer snapshots first."""
    snaps = read_table(spark, sf001, "session_snapshots").withColumn("part", F.pmod(F.xxhash64("session_id", "snapshot_ts"), F.lit(5)))
    src, job = str(tmp_path / "in"), J.BlockingStream(str(tmp_path / "rank"), str(tmp_path / "rows"))
    for part in range(5):
        new = snaps.where(F.col("part") == part).drop("part").orderBy(F.col("snapshot_ts").desc()).coalesce(1)
        new.write.mode("append").parquet(os.path.join(src, "session_snapshots.parquet"))
        job.start(read_stream(spark, src, "session_snapshots"), str(tmp_path / "ck")).awaitTermination()
    _same(job.result(spark), fleet.block_leaders(spark, src))


def test_log_ignores_an_attempt_that_was_not_finished(spark, tmp_path):
    log = BatchLog(str(tmp_path / "log"), "k bigint")
    log.write(spark.range(3).withColumnRenamed("id", "k"), 0)
    for name in ("0", "z"):
        part = str(tmp_path / "log" / "batch=0" / f"attempt={name}")
        spark.range(1).withColumnRenamed("id", "k").write.parquet(part)
        os.rename(part + "/_SUCCESS", str(tmp_path / f"done-{name}"))
    assert log.read_all(spark).count() == 3


def test_batches_that_a_compaction_covers_are_not_opened(spark, tmp_path, monkeypatch):
    log, opened = BatchLog(str(tmp_path / "log"), "k bigint"), []
    for b in range(6):
        log.write(spark.range(b, b + 1).withColumnRenamed("id", "k"), b)
    log.compact(spark, ["k"], 3)
    plain = BatchLog._attempt
    monkeypatch.setattr(BatchLog, "_attempt", lambda self, spark, folder: opened.append(os.path.basename(folder)) or plain(self, spark, folder))
    assert log.read_all(spark).count() == 6
    assert opened == ["upto=3", "batch=4", "batch=5"]
