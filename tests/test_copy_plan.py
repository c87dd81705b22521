"""Copy plans: strategies and restore paths worked out by hand, and no volume filled beyond its room."""

from pyspark.sql import functions as F

from fleetlens.operators import capacity as C
from fleetlens.operators.copy_plan import choose_strategies, plan_files
from fleetlens.plans import placement
from fleetlens.sources.tables import SCHEMAS, Tables

MB = 128  # pages


def _plan(spark, jobs, files, volumes, maps=(), rules=()):
    def frame(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    files = frame("db_files", [(s, d, i, n, p, 1 if i == 2 else 0, "LOG" if i == 2 else "ROWS", mb * MB, None) for s, d, i, n, p, mb in files])
    volumes = frame("volumes", [(s, n, None, 3, 10**9, None if mb is None else mb * 2**20, False, False) for s, n, mb in volumes])
    servers = spark.createDataFrame([(1,), (2,)], "server_id bigint")
    maps, rules = frame("file_maps", maps), frame("folder_rules", rules)
    chosen = choose_strategies(frame("copy_jobs", jobs), servers, files, maps, rules)
    out = plan_files(chosen, files, volumes, C.eligible_volumes(volumes), maps, rules, "Restore\\")
    return {(r.job_id, r.file_id): (r.strategy, r.restore_path, r.error, r.job_failed) for r in out.collect()}


SOURCE = [(1, "a", 1, "a", "D:\\x\\a.mdf", 10), (1, "a", 2, "a_log", "D:\\x\\a.ldf", 5)]


def test_each_job_uses_the_first_strategy_that_applies(spark):
    files = SOURCE + [(2, "old", 1, "A", "D:\\kept\\old.mdf", 1), (2, "old", 2, "other", "D:\\also\\old.ldf", 1)]
    jobs = [(1, 1, "a", 2, "j1", True, True, True), (2, 1, "a", 2, "j2", None, True, True), (3, 1, "a", 2, "old", False, True, True),
            (4, 1, "a", 2, "j4", None, None, True), (5, 1, "a", 2, "j5", None, None, None), (6, 1, "gone", 2, "j6", None, None, None),
            (7, 1, "a", 3, "j7", None, None, None), (8, 1, "a", 2, "j5", None, None, None)]
    maps = [(1, "a", "D:\\no.mdf"), (2, "A", "D:\\map\\a.mdf")]
    rules = [(4, "D:\\", "D:\\f2"), (4, "E:\\", "D:\\f1\\"), (5, "d:", "Data"), (5, "D:\\m*", "Else")]
    got = _plan(spark, jobs, files, [(2, "D:\\", 1000)], maps, rules)
    assert got == {
        (1, 1): ("no move", "D:\\x\\a.mdf", None, False), (1, 2): ("no move", "D:\\x\\a.ldf", None, False),
        (2, 1): ("manual", "D:\\map\\a.mdf", None, True), (2, 2): ("manual", None, "no mapping", True),
        (3, 1): ("existing", "D:\\kept\\old.a.mdf", None, False), (3, 2): ("existing", "D:\\also\\old.a_log.ldf", None, False),
        (4, 1): ("forced folders", "D:\\f1\\j4.a.mdf", None, False), (4, 2): ("forced folders", "D:\\f2\\j4.a_log.ldf", None, False),
        (5, 1): ("disk volumes", "D:\\Data\\j5.a.mdf", None, False), (5, 2): ("disk volumes", "D:\\Data\\j5.a_log.ldf", None, False),
        (6, None): (None, None, "no source files", True), (7, None): (None, None, "unknown destination", True),
        (8, None): (None, None, "destination taken", True),
    }


def test_replaced_files_give_room_and_given_places_take_it(spark):
    replaced = [(2, "b", 1, "b", "D:\\b.mdf", 12)]
    spread, fixed = (1, 1, "a", 2, "b", None, None, None), (2, 1, "a", 2, "c", True, None, None)
    # 4 MB free and 12 MB given back hold the 15 MB of one copy, but not those of two
    assert {v[2] for v in _plan(spark, [spread], SOURCE + replaced, [(2, "D:\\", 4)]).values()} == {None}
    got = _plan(spark, [spread, fixed], SOURCE + replaced, [(2, "D:\\", 4)])
    assert [got[2, 1][2], got[2, 2][2], got[1, 1][2], got[1, 2][2]] == [None, None, "no volume", "no volume"]
    got = _plan(spark, [fixed], SOURCE, [(2, "D:\\", 14)])
    assert {v[2:] for v in got.values()} == {("not enough space", True)}


def test_no_volume_of_the_fleet_is_overfilled(spark, sf001):
    t = Tables(spark, sf001)
    plan = placement.placement_report(spark, sf001)
    assert plan.select("job_id").distinct().count() == t.copy_jobs.count()
    runs = plan.where("strategy IS NOT NULL").persist()
    put = runs.where("error IS NULL").select(F.col("dest_server_id").alias("server_id"), F.col("dest_database").alias("database_name"),
                                            "file_id", F.col("restore_path").alias("physical_name"), "size_bytes")
    gone = C.user_files(t.db_files).join(
        runs.select(F.col("dest_server_id").alias("server_id"), F.col("dest_database").alias("database_name")),
        ["server_id", "database_name"], "left_semi").withColumn("size_bytes", -F.col("size_pages") * C.PAGE_BYTES)
    moved = C.match_volume(put, t.volumes).unionByName(C.match_volume(gone.select(*put.columns), t.volumes))
    full = moved.groupBy("server_id", "volume_name").agg(F.sum("size_bytes").alias("more"), F.max("volume_free_bytes").alias("free"))
    assert put.count() > 0 and full.where("more > free").count() == 0
