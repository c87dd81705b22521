"""Fleet query jobs: fan-out over selected targets, outcomes, policies, messages, answers, blocking."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.versions import skip_reason, version_parts
from fleetlens.operators import capacity as C
from fleetlens.operators import fleet as FL
from fleetlens.operators import sessions as S
from fleetlens.operators.isolation import Check, isolated_fanout, run_checks
from fleetlens.operators.logs import distinct_lines
from fleetlens.plans.inventory import _PROPS_CTE, _VERSION_CTE, target_selection
from fleetlens.sources.tables import Tables


def database_files(rows: DataFrame) -> DataFrame:
    """The per-target query of the standard fan-out: file count and pages per database."""
    return rows.groupBy("server_id", "database_name").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("size_pages").alias("size_pages")
    )


def query_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Database file counts and pages of every selected production target, tagged by target."""
    targets = target_selection(spark, root).where("selected")
    return FL.fanout(targets, Tables(spark, root).db_files, database_files)


def query_fanout_status(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of the database-files query on every registered server, gated to 10.50 through 13."""
    t = Tables(spark, root)
    servers = t.fleet_servers.withColumn("__skip", skip_reason(version_parts(F.col("product_version")), "10.50", "13"))
    results, errors = isolated_fanout(servers.where(F.col("__skip").isNull()), t.db_files, database_files)
    return FL.fanout_status(servers, results, F.col("__skip"), errors=errors)


def fullest_volume(volumes: Iterator[dict]) -> int | None:
    """The greatest percentage of its bytes that any volume has in use, rounded down."""
    return max((100 * (v["total_bytes"] - v["free_bytes"]) // v["total_bytes"] for v in volumes), default=None)


def major_version(servers: Iterator[dict]) -> int:
    """The first number of the product version."""
    text = next(servers)["product_version"].strip(" ").partition(".")[0]
    if not re.fullmatch("[0-9]{1,9}", text):
        raise ValueError(f"no version number: {text!r}")
    return int(text)


def log_pages(files: Iterator[dict]) -> int | None:
    """Pages of all log files, if the use of every file is known."""
    pages = None
    for f in files:
        if f["used_pages"] is None:
            raise LookupError("a database could not be read")
        if f["type_code"] == 1:
            pages = (pages or 0) + f["size_pages"]
    return pages


def fleet_user_checks(spark: SparkSession, root: str) -> DataFrame:
    """Three checks written as plain Python, run on every server; an error fails one check on one server."""
    t = Tables(spark, root)
    files = C.distinct_files(t.db_files).select("server_id", "type_code", "size_pages", "used_pages")
    checks = [
        Check("fullest_volume", t.volumes.where("drive_type = 3").select("server_id", "total_bytes", "free_bytes"), fullest_volume),
        Check("major_version", t.fleet_servers.select("server_id", "product_version"), major_version),
        Check("log_pages", files, log_pages),
    ]
    return run_checks(t.fleet_servers, checks)


# what the checks return, without their error texts
FLEET_USER_CHECKS_SQL = """
WITH v AS (SELECT server_id, max(CASE WHEN total_bytes > 0 THEN 100 * (total_bytes::HUGEINT - free_bytes) // total_bytes END) AS value,
                  bool_or(total_bytes = 0 OR free_bytes IS NULL) AS bad FROM volumes WHERE drive_type = 3 GROUP BY 1),
f AS (SELECT server_id, sum(size_pages) FILTER (WHERE type_code = 1) AS value, bool_or(used_pages IS NULL) AS bad
      FROM (SELECT DISTINCT ON (server_id, database_name, file_id) * FROM db_files) GROUP BY 1),
s AS (SELECT server_id, split_part(trim(product_version), '.', 1) AS major FROM fleet_servers),
c AS (SELECT s.server_id, 'fullest_volume' AS check_name, coalesce(v.bad, false) AS bad, v.value FROM s LEFT JOIN v USING (server_id)
      UNION ALL SELECT s.server_id, 'log_pages', coalesce(f.bad, false), f.value FROM s LEFT JOIN f USING (server_id)
      UNION ALL SELECT server_id, 'major_version', NOT coalesce(regexp_full_match(major, '[0-9]{1,9}'), false), TRY_CAST(major AS BIGINT) FROM s)
SELECT server_id, check_name, CASE WHEN bad THEN 'failed' ELSE 'ok' END AS status, CAST(CASE WHEN NOT bad THEN value END AS BIGINT) AS value FROM c
"""


def policy_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every file policy checked against every registered server, with violation counts."""
    t = Tables(spark, root)
    tc, path = F.col("type_code"), F.lower(F.col("physical_name"))
    policies = {
        "log_off_system_drive": (tc != 1) | ~path.startswith("c:\\"),
        "used_pages_known": F.col("used_pages").isNotNull(),
        "no_filestream": tc != 2,
    }
    return FL.check_policies(C.distinct_files(t.db_files), policies, t.fleet_servers, pattern="*")


POLICY_CHECKS_SQL = """
WITH f AS (SELECT DISTINCT * FROM db_files),
v AS (SELECT server_id,
        count(*) FILTER (WHERE type_code = 1 AND starts_with(lower(physical_name), 'c:' || chr(92))) AS a,
        count(*) FILTER (WHERE used_pages IS NULL) AS b,
        count(*) FILTER (WHERE type_code = 2) AS c
      FROM f GROUP BY 1),
s AS (SELECT s.server_id, coalesce(a, 0) AS a, coalesce(b, 0) AS b, coalesce(c, 0) AS c
      FROM fleet_servers s LEFT JOIN v ON s.server_id = v.server_id)
SELECT 'log_off_system_drive' AS policy, server_id AS target, a = 0 AS result, 'violations: ' || a AS details FROM s
UNION ALL SELECT 'used_pages_known', server_id, b = 0, 'violations: ' || b FROM s
UNION ALL SELECT 'no_filestream', server_id, c = 0, 'violations: ' || c FROM s
"""


def message_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per target: server messages, errors among them and the error texts in order."""
    # copies of a line are identical, so filtering before removing them is the same and reaches the scan
    logs = Tables(spark, root).op_logs.where(F.col("severity").isNotNull() & F.col("server_id").isNotNull())
    return FL.summarize_errors(distinct_lines(logs))


MESSAGE_ERRORS_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, seq) * FROM op_logs),
m AS (SELECT * FROM l WHERE severity IS NOT NULL AND server_id IS NOT NULL)
SELECT server_id AS target, count(*) AS messages, count(*) FILTER (WHERE severity >= 11) AS errors,
       string_agg(CASE WHEN severity >= 11 THEN message END, chr(10) ORDER BY run_id, seq) AS error_text
FROM m GROUP BY server_id
"""


def ack_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monitoring-server answers per host: success, failure, malformed lines and summed counters."""
    lines = distinct_lines(Tables(spark, root).op_logs.where(F.col("tool") == "sender"))
    return FL.summarize_acks(FL.parse_acks(lines))


ACK_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, seq) * FROM op_logs WHERE tool = 'sender'),
p AS (SELECT server_id, CASE WHEN json_valid(r) THEN r END AS raw
      FROM (SELECT server_id, nullif(regexp_extract(message, 'answer[^\\[](\\[.*)$', 1), '') AS r FROM l)),
j AS (SELECT server_id,
             CASE WHEN json_type(raw, '$[0].response') = 'VARCHAR'
                  THEN json_extract_string(raw, '$[0].response') END AS resp,
             json_extract_string(raw, '$[0].info') AS info FROM p),
c AS (SELECT server_id, resp,
             CASE WHEN resp IS NULL THEN 0 ELSE coalesce(TRY_CAST(trim(regexp_extract(info, 'processed:\\s*([^;]*)', 1)) AS BIGINT), 0) END AS pr,
             CASE WHEN resp IS NULL THEN 0 ELSE coalesce(TRY_CAST(trim(regexp_extract(info, 'failed:\\s*([^;]*)', 1)) AS BIGINT), 0) END AS fa,
             CASE WHEN resp IS NULL THEN 0 ELSE coalesce(TRY_CAST(trim(regexp_extract(info, 'total:\\s*([^;]*)', 1)) AS BIGINT), 0) END AS tt
      FROM j)
SELECT server_id, count(*) FILTER (WHERE resp = 'success') AS success_lines,
       count(*) FILTER (WHERE resp IS NOT NULL AND resp <> 'success') AS failure_lines,
       count(*) FILTER (WHERE resp IS NULL) AS malformed_lines,
       CAST(sum(pr) AS BIGINT) AS processed, CAST(sum(fa) AS BIGINT) AS failed, CAST(sum(tt) AS BIGINT) AS total
FROM c GROUP BY server_id
"""


def block_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Per session snapshot, sessions that block others directly or through chains, ranked."""
    return S.block_leaders(Tables(spark, root).session_snapshots)


BLOCK_LEADERS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT ON (server_id, snapshot_ts, session_id) * FROM session_snapshots),
link AS (SELECT server_id, snapshot_ts, session_id AS y, blocking_session_id AS x FROM s
         WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0 AND blocking_session_id <> session_id),
reach(server_id, snapshot_ts, y, x) AS (
  SELECT server_id, snapshot_ts, y, x FROM link
  UNION
  SELECT r.server_id, r.snapshot_ts, r.y, l.x FROM reach r
  JOIN link l ON l.server_id = r.server_id AND l.snapshot_ts = r.snapshot_ts AND l.y = r.x),
bc AS (SELECT server_id, snapshot_ts, x AS session_id, count(DISTINCT y) FILTER (WHERE y <> x) AS blocked_count
       FROM reach GROUP BY ALL),
h AS (SELECT bc.*, NOT EXISTS (SELECT 1 FROM link l WHERE l.server_id = bc.server_id AND l.snapshot_ts = bc.snapshot_ts
                                AND l.y = bc.session_id) AS is_head
      FROM bc WHERE blocked_count >= 1)
SELECT server_id, snapshot_ts, CAST(session_id AS INTEGER) AS session_id, blocked_count, is_head,
       CAST(row_number() OVER (PARTITION BY server_id, snapshot_ts ORDER BY blocked_count DESC, session_id) AS INTEGER) AS rank
FROM h
"""


def connections_to_close(spark: SparkSession, root: str) -> DataFrame:
    """User sessions per database in each server's latest snapshot."""
    return S.connections_to_close(Tables(spark, root).session_snapshots)


CONNECTIONS_TO_CLOSE_SQL = """
WITH l AS (SELECT * FROM session_snapshots s
           WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM session_snapshots t WHERE t.server_id = s.server_id))
SELECT server_id, database_name, list_sort(list(DISTINCT session_id)) AS sessions, count(DISTINCT session_id) AS session_count
FROM l WHERE session_id >= 51 GROUP BY ALL
"""


QUERY_FANOUT_SQL = "WITH " + _PROPS_CTE + "," + _VERSION_CTE + """,
sel AS (SELECT ver.server_id FROM ver JOIN piv ON ver.server_id = piv.server_id
        WHERE lower(piv.environment) = 'prod'
          AND (CASE WHEN vp IS NULL OR vp < [10, 50, 0, 0] OR vp > [13, 0, 0, 0] THEN 1 ELSE 0 END) = 0)
SELECT server_id AS target, database_name, count(*) AS file_count, sum(size_pages) AS size_pages
FROM db_files WHERE server_id IN (SELECT server_id FROM sel) GROUP BY ALL
"""

QUERY_FANOUT_STATUS_SQL = "WITH " + _VERSION_CTE + """,
r AS (SELECT server_id, count(DISTINCT database_name) AS n FROM db_files GROUP BY 1),
g AS (SELECT server_id, CASE WHEN vp IS NULL THEN 'unknown version' WHEN vp < [10, 50, 0, 0] THEN 'below minimum'
                             WHEN vp > [13, 0, 0, 0] THEN 'above maximum' END AS reason FROM ver)
SELECT g.server_id AS target,
       CASE WHEN reason IS NOT NULL THEN 'skipped' WHEN coalesce(n, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN reason IS NOT NULL THEN 0 ELSE coalesce(n, 0) END AS rows, reason AS error
FROM g LEFT JOIN r ON g.server_id = r.server_id
"""


def distinct_logins_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per login (trimmed, any case), the number of distinct server databases it was seen in.

    The count is exact: pairs are de-duplicated by a partially aggregated group-by, then counted
    per login, so a login seen everywhere is still split over many tasks in the first step.
    """
    s = Tables(spark, root).session_snapshots
    pairs = s.select(F.lower(F.trim("login_name")).alias("login"), "server_id", "database_name").distinct()
    return pairs.groupBy("login").agg(F.count(F.lit(1)).alias("approx_databases"))


DISTINCT_LOGINS_APPROX_SQL = """
SELECT lower(trim(login_name)) AS login, count(DISTINCT (server_id, database_name)) AS approx_databases
FROM session_snapshots GROUP BY 1
"""


def query_fanout_failures(spark: SparkSession, root: str) -> DataFrame:
    """Number and greatest value of each server's tier property; a value that is no integer fails its server only."""
    t = Tables(spark, root)
    tiers = t.property_values.where(F.lower(F.trim("prop_name")) == "tier")
    return FL.isolated_results(t.fleet_servers, tiers, F.col("prop_value"))


QUERY_FANOUT_FAILURES_SQL = """
WITH v AS (SELECT server_id, prop_value, regexp_full_match(prop_value, ' *[+-]?[0-9]{1,9} *') AS good FROM property_values
           WHERE lower(trim(prop_name)) = 'tier' AND prop_value IS NOT NULL),
g AS (SELECT server_id, count(*) AS n, max(CASE WHEN good THEN CAST(trim(prop_value) AS INTEGER) END) AS top,
             min(CASE WHEN NOT good THEN prop_value END) AS bad FROM v GROUP BY server_id)
SELECT s.server_id AS target,
       CASE WHEN bad IS NOT NULL THEN 'failed' WHEN n IS NULL THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN bad IS NULL THEN coalesce(n, 0) END AS value_count, CASE WHEN bad IS NULL THEN top END AS top_tier,
       'not an integer: ' || bad AS error
FROM fleet_servers s LEFT JOIN g ON s.server_id = g.server_id
"""


# Oldest backup that still counts as recent in the recovery policy.
BACKED_UP_SINCE = dt.datetime(2026, 3, 1)


def policy_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Enabled storage and recovery policies, with the servers of each group and those that break them."""
    t = Tables(spark, root)
    files, user_files = C.distinct_files(t.db_files), C.user_files(t.db_files)
    recent = t.backup_files.where(F.col("last_write_time") >= F.lit(BACKED_UP_SINCE).cast("timestamp_ntz"))
    tenth_free = F.col("free_bytes").cast("decimal(20,0)") * 10 >= F.col("total_bytes")
    policies = [
        FL.ServerPolicy("data_off_c", "storage", True, user_files.where(F.lower("physical_name").startswith("c:\\"))),
        FL.ServerPolicy("free_tenth", "storage", True, t.volumes.where((F.col("drive_type") == 3) & ~tenth_free)),
        FL.ServerPolicy("backed_up", "recovery", True, user_files.join(recent, ["server_id", "database_name"], "left_anti")),
        FL.ServerPolicy("no_filestream", "storage", False, files.where("type_code = 2")),
        FL.ServerPolicy("usage_read", "collection", True, files.where("used_pages IS NULL")),
    ]
    return FL.policy_compliance(policies, lambda p: p.enabled and p.category in ("storage", "recovery"), t.fleet_servers)


POLICY_COMPLIANCE_SQL = """
WITH uf AS (SELECT * FROM db_files WHERE database_name NOT IN ('master', 'model', 'msdb', 'tempdb')),
b AS (SELECT 'data_off_c' AS policy, server_id FROM uf WHERE starts_with(lower(physical_name), 'c:' || chr(92))
      UNION SELECT 'free_tenth', server_id FROM volumes WHERE drive_type = 3 AND free_bytes * 10 < total_bytes
      UNION SELECT 'backed_up', server_id FROM uf WHERE NOT EXISTS (
        SELECT 1 FROM backup_files k WHERE k.server_id = uf.server_id AND k.database_name = uf.database_name
          AND k.last_write_time >= TIMESTAMP '2026-03-01 00:00:00')),
s AS (SELECT DISTINCT server_id, server_group_id FROM fleet_servers),
p AS (SELECT unnest(['data_off_c', 'free_tenth', 'backed_up']) AS policy)
SELECT p.policy, s.server_group_id, count(*) AS servers, count(b.server_id) AS failing
FROM s CROSS JOIN p LEFT JOIN b ON b.policy = p.policy AND b.server_id = s.server_id GROUP BY ALL
"""
