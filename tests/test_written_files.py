"""The files that jobs write: how many there are, what they hold and in which order."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import access as A
from fleetlens.plans import access, loads, metrics
from fleetlens.sources import curated
from fleetlens.sources.folders import list_files
from fleetlens.sources.literals import rows_frame
from fleetlens.sources.sinks import write_per_key
from fleetlens.sources.tables import Tables, read_table


def text_files(root):
    """Lines of each text file under a folder, by the folder's path below it; a second file in one folder is an error."""
    found = {}
    for folder, _, names in os.walk(root):
        parts = [n for n in names if n.endswith(".txt")]
        assert len(parts) <= 1
        for n in parts:
            with open(os.path.join(folder, n), encoding="utf-8", newline="\n") as f:
                found[os.path.relpath(folder, root)] = f.read().split("\n")[:-1]
    return found


@pytest.fixture()
def out(monkeypatch, tmp_path):
    """The folder that takes the place of a run's own."""
    for module in (access, loads, metrics):
        monkeypatch.setattr(module, "run_dir", lambda spark, job: str(tmp_path / job))
    return str(tmp_path)


@pytest.mark.parametrize("job", ["metric_lines", "metric_collection"])
def test_one_file_of_sender_lines_per_host(spark, sf001, out, job):
    rows = getattr(metrics, job)(spark, sf001)
    if job == "metric_collection":
        rows = metrics.M.sender_lines(rows)
    want = defaultdict(list)
    for r in rows.collect():
        want[r.host].append(r.line)
    files = text_files(f"{out}/{job}/lines")
    assert len(files) == len(want) > 20
    assert sorted(map(sorted, files.values())) == sorted(map(sorted, want.values()))
    if job == "metric_collection":
        assert spark.read.text(f"{out}/{job}/errors").isEmpty()


def test_one_script_per_database_with_statements_in_order(spark, sf001, out):
    want = defaultdict(list)
    for r in access.access_script(spark, sf001).orderBy("server_id", "database_name", "stmt_no").collect():
        if r.statement is not None:
            want[r.server_id, r.database_name].append(r.statement)
    files = text_files(f"{out}/access_script/scripts")
    assert len(files) == len(want) > 100
    assert sorted("\n".join(f) for f in files.values()) == sorted("\n".join(w) for w in want.values())


def test_loads_write_partitions_and_quarantine(spark, sf001, out):
    report = {r.table_name: r for r in loads.capacity_snapshot_load(spark, sf001).collect()}
    folder = f"{out}/capacity_snapshot_load"
    for name, r in report.items():
        good, bad = curated.read_current(spark, f"{folder}/{name}"), curated.read_current(spark, f"{folder}/{name}_quarantine")
        assert (good.count(), bad.count()) == (r.rows_written, r.rows_quarantined)
        assert good.select("server_id").distinct().count() == sum(d.startswith("server_id=") for _, dirs, _ in os.walk(f"{folder}/{name}") for d in dirs)
    backups = curated.read_current(spark, f"{folder}/backup_files_quarantine")
    assert [r.reason for r in backups.select("reason").distinct().collect()] == ["no write time"]
    assert backups.where("last_write_time IS NOT NULL").isEmpty()
    assert backups.count() == read_table(spark, sf001, "backup_files").where("last_write_time IS NULL").distinct().count() > 0


def test_access_load_writes_what_it_reports(spark, sf001, out):
    for r in loads.access_snapshot_load(spark, sf001).collect():
        folder = f"{out}/access_snapshot_load/{r.table_name}"
        assert curated.read_current(spark, folder).count() == r.rows_written
        bad = curated.read_current(spark, folder + "_quarantine")
        assert bad.count() == r.rows_quarantined and bad.where(F.col("reason").isNull()).isEmpty()


@pytest.mark.parametrize("form", ["text", "parquet"])
def test_one_file_per_key_and_nothing_else(spark, tmp_path, form):
    # made-up names with everything that a folder name must escape
    names = [None, "plain", "a/b", "c=d %41", "it's \"x\"?", "[é] ü\t{z}", *(f"db{i}" for i in range(60))]
    rows = rows_frame(spark, [(i % 3, name, f"line {i} of {k}") for i, name in enumerate(names) for k in range(3)], "server bigint, name string, line string")
    if form == "parquet":
        rows = rows.withColumn("at", F.lit("2026-03-01 12:00:00.123456").cast("timestamp_ntz"))
    path = str(tmp_path / form)
    write_per_key(rows.repartition("server", "name").sortWithinPartitions("server", "name", "line"), path, ["server", "name"], form)
    back = spark.read.format(form).load(path).withColumnsRenamed({"value": "line"}).withColumn("server", F.col("server").cast("bigint"))
    assert sorted(back.select(rows.columns).collect(), key=str) == sorted(rows.collect(), key=str)
    assert sum("part-" in file for _, _, files in os.walk(path) for file in files) == len(names)
    with pytest.raises(FileExistsError):
        write_per_key(rows, path, ["server", "name"], form)


def test_listed_files_do_not_pass_through_the_driver(spark, tmp_path):
    for name in ("a.bak", "x y/é%20.bak", "x y/deep/er/b.bak", "x y/_hidden", ".c.bak", "d/empty"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("" if name == "d/empty" else name)
    files = list_files(spark, str(tmp_path))
    want = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(str(tmp_path)).select("path", "modificationTime", "length")
    assert sorted(map(tuple, files.collect())) == sorted(map(tuple, want.collect())) and files.count() == 3
    assert not [f for f in files.inputFiles() if f.endswith(".bak")]


def test_permissions_are_dealt_over_more_tasks_as_tables_grow(spark, sf001, monkeypatch):
    monkeypatch.setattr(A, "TASK_ROWS", 200, raising=False)
    t = Tables(spark, sf001)
    held = A.effective_permissions(t.db_principals, t.role_members, t.perm_grants)
    assert held.select(F.spark_partition_id()).distinct().count() > 20
