"""Failing targets, checks and metric sources cost their own result only; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import isolation, metrics
from fleetlens.operators.fleet import fanout_status, isolated_results
from fleetlens.operators.isolation import Check, isolated_fanout, run_checks
from fleetlens.plans import fleet
from fleetlens.sources.literals import rows_frame
from tests.oracle import assert_same, duck


def ratios(rows):
    """A query that divides by what it finds, which fails in ANSI mode where that is 0."""
    return rows.groupBy("server_id").agg(F.sum(100 / F.col("n")).alias("ratio"))


def test_failing_targets_are_found_by_halving(spark, monkeypatch):
    bad, jobs = {17, 500, 999}, []
    targets = spark.range(1000).withColumnRenamed("id", "server_id")
    data = targets.crossJoin(spark.range(3)).select("server_id", F.when(F.col("server_id").isin(*bad), 0).otherwise(F.col("id") + 1).alias("n"))
    plain = isolation.fanout
    monkeypatch.setattr(isolation, "fanout", lambda *args: jobs.append(1) or plain(*args))
    rows, errors = isolated_fanout(targets, data.where("server_id <> 4"), ratios)
    assert {r.target for r in errors.collect()} == bad and all("DIVIDE_BY_ZERO" in r.error for r in errors.collect())
    assert {r.target: round(r.ratio) for r in rows.collect()} == {i: 183 for i in range(1000) if i not in bad | {4}}
    assert len(jobs) <= 2 * len(bad) * 10 + 1
    status = {r.target: (r.status, r.rows) for r in fanout_status(targets, rows, errors=errors).collect()}
    assert status[17] == ("failed", 0) and status[4] == ("empty", 0) and status[5] == ("ok", 1)


def test_a_working_query_takes_one_job_and_a_wrong_one_fails_everywhere(spark, monkeypatch):
    targets, jobs = spark.range(50).withColumnRenamed("id", "server_id"), []
    plain = isolation.fanout
    monkeypatch.setattr(isolation, "fanout", lambda *args: jobs.append(1) or plain(*args))
    rows, errors = isolated_fanout(targets, targets.withColumn("n", F.lit(4)), ratios)
    assert rows.count() == 50 and errors.isEmpty() and len(jobs) == 1
    rows, errors = isolated_fanout(targets, targets, ratios)
    assert rows.isEmpty() and errors.count() == 50 and len(jobs) == 2
    rows, errors = isolated_fanout(targets.limit(0), targets.withColumn("n", F.lit(4)), ratios)
    assert rows.isEmpty() and errors.isEmpty()


def test_any_error_of_a_check_costs_one_row(spark):
    targets = rows_frame(spark, [(1,), (2,), (3,), (4,)], "server_id bigint")
    rows = rows_frame(spark, [(1, 5), (1, 7), (2, None), (3, 0), (9, 1)], "server_id bigint, n int")

    class Odd(Exception):
        pass

    def quits(found):
        if any(r["n"] == 0 for r in found):
            raise SystemExit(3)
        return 1

    def own_error(found):
        if sum(1 for _ in found) == 2:
            raise Odd
        return None

    checks = [Check("sum", rows, lambda found: sum(r["n"] for r in found)), Check("quits", rows, quits), Check("own", rows, own_error), Check("text", rows, lambda found: "x")]
    got = {(r.server_id, r.check_name): (r.status, r.value) for r in run_checks(targets, checks).collect()}
    assert len(got) == 16
    assert [got[i, "sum"] for i in (1, 2, 3, 4)] == [("ok", 12), ("failed", None), ("ok", 0), ("ok", 0)]
    assert [got[i, "quits"][0] for i in (1, 2, 3, 4)] == ["ok", "ok", "failed", "ok"]
    assert [got[i, "own"][0] for i in (1, 2, 3, 4)] == ["failed", "ok", "ok", "ok"]
    assert {got[i, "text"] for i in (1, 2, 3, 4)} == {("failed", None)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_checks_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = fleet.fleet_user_checks(spark, root)
    assert found.where("(status = 'failed') <> (error IS NOT NULL)").isEmpty()
    assert_same(found.drop("error"), duck(root), fleet.FLEET_USER_CHECKS_SQL)


def test_a_metric_source_may_raise_any_error(spark):
    def broken(spark):
        return {}["missing"]

    good = metrics.Metric("good[?]", rows_frame(spark, [("h", 1)], "host string, n int"))
    got = metrics.collect_metrics(spark, [good, metrics.Metric("broken", broken)]).collect()
    assert {(r.key, r.error is None) for r in got} == {("good[n]", True), ("broken", False)}


def test_a_line_feed_is_not_part_of_an_integer(spark):
    rows = rows_frame(spark, [(1, "12\n"), (2, " 12 ")], "server_id bigint, v string")
    got = {r.target: r.status for r in isolated_results(rows.select("server_id"), rows, F.col("v")).collect()}
    assert got == {1: "failed", 2: "ok"}
