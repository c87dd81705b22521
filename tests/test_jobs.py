"""Jobs without a SQL statement of their result: approximate answers, learned levels, copies, loads."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import capacity, copy, loads, logs, metrics
from fleetlens.sources.copy import PostScript, apply_post_sql, copy_tables
from fleetlens.sources.query import query, query_many, register_tables
from fleetlens.sources.tables import read_table


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.q: r.value for r in capacity.volume_free_quantiles_approx(spark, sf001).collect()}
    v = read_table(spark, sf001, "volumes").where("drive_type = 3 AND free_bytes IS NOT NULL AND total_bytes > 0")
    vals = sorted(r.f for r in v.select((F.col("free_bytes") / F.col("total_bytes")).alias("f")).collect())
    n = len(vals)

    def exact(q):
        q = min(max(q, 0.0), 1.0)
        k = max(1, -(-int(q * n * 1000000) // 1000000))
        return vals[min(k, n) - 1]

    for q in (0.5, 0.9, 0.99):
        assert exact(q - 0.01) <= got[q] <= exact(q + 0.01)


def test_learned_levels_beat_the_rule(spark, sf001):
    ev = logs.log_level_evaluation(spark, sf001).first()
    assert ev.model_accuracy >= 0.8 and ev.model_accuracy >= ev.rule_accuracy
    pred = logs.log_level_learned(spark, sf001)
    assert pred.where(~F.col("predicted_level").isin("PROGRESS", "DETAILED", "DEBUG", "VERBOSE")).count() == 0
    lines = read_table(spark, sf001, "op_logs").dropDuplicates(["run_id", "seq"])
    unlabelled = lines.where(F.col("level").isNull()).count()
    assert pred.where(~F.col("held_out")).count() == unlabelled


def test_metric_collect_reports_broken_definition(spark, sf001):
    rows = metrics.metric_collect(spark, sf001).collect()
    errors = [r for r in rows if r.error is not None]
    assert [r.key for r in errors] == ["mssql.broken[?]"]
    assert any(r.key.startswith("mssql.files[") for r in rows) and any(r.key == "mssql.sessions[sessions]" for r in rows)


def test_copy_refuses_source_and_honours_dry_run_and_replace(spark, sf001, scratch):
    with pytest.raises(ValueError):
        copy_tables(spark, sf001, sf001, ["volumes"])
    dst = os.path.join(scratch, "dst")
    dry = copy_tables(spark, sf001, dst, ["volumes"], dry_run=True).first()
    assert dry.action == "would copy" and dry.dest_rows is None and not os.path.exists(dst)
    first = copy_tables(spark, sf001, dst, ["volumes"]).first()
    assert first.action == "copied" and first.source_rows == first.dest_rows
    again = copy_tables(spark, sf001, dst, ["volumes"]).first()
    assert again.action == "exists"
    safety = os.path.join(scratch, "safety")
    rep = copy_tables(spark, sf001, dst, ["volumes"], replace=True, backup_to=safety).first()
    assert rep.action == "copied" and os.path.isdir(os.path.join(safety, "volumes"))


def test_post_sql_stop_on_error(spark, sf001, scratch):
    dest = os.path.join(scratch, "copy")
    copy_tables(spark, sf001, dest, ["db_files", "volumes"])
    out = {r.script_name: r.status for r in apply_post_sql(spark, dest, ["db_files", "volumes"], copy.POST_SCRIPTS,
                                                            "StopOnError").collect()}
    assert out == {"01_user_files": "ok", "02_broken": "failed", "03_fixed_volumes": "not run"}
    assert read_table(spark, sf001, "db_files").where("database_name = 'master'").count() > 0


def test_query_many_keeps_results_separate(spark, sf001):
    register_tables(spark, sf001, ["fleet_servers", "session_snapshots"])
    status, results = query_many(spark, copy.BATCH_STATEMENTS)
    assert [r.ok for r in status.orderBy("result_index").collect()] == [True, False, True]
    assert results[0].columns == ["n"] and results[1] is None and results[2].columns == ["server_id", "latest"]
    with pytest.raises(ValueError):
        query(spark, "   ")


def test_inventory_merge_is_idempotent_and_keeps_missing_ids(spark, sf001, scratch):
    table = os.path.join(scratch, "inventory")
    servers, groups = read_table(spark, sf001, "fleet_servers"), read_table(spark, sf001, "server_groups")
    first = sorted(map(tuple, loads.load_inventory(spark, servers, groups, table).collect()))
    again = sorted(map(tuple, loads.load_inventory(spark, servers, groups, table).collect()))
    assert first == again
    later = servers.where("server_id % 2 = 0").withColumn("description", F.lit("changed"))
    merged = {r.server_id: r.description for r in loads.load_inventory(spark, later, groups, table).collect()}
    assert len(merged) == len(first)
    assert all(merged[i] == "changed" for i in merged if i % 2 == 0)


def test_property_merge_replaces_pairs_it_contains(spark, scratch):
    table = os.path.join(scratch, "props")
    a = spark.createDataFrame([(1, "Env ", "prod"), (1, "tier", "1"), (2, "env", "")], "server_id bigint, prop_name string, prop_value string")
    loads.merge_property_table(spark, a, table)
    b = spark.createDataFrame([(1, "env", "dev")], "server_id bigint, prop_name string, prop_value string")
    got = {(r.server_id, r.prop_name): r.prop_value for r in loads.merge_property_table(spark, b, table).collect()}
    assert got == {(1, "env"): "dev", (1, "tier"): "1", (2, "env"): None}
