"""Monitoring jobs: items, discovery documents and sender input files for a whole fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import host_of
from fleetlens.operators import metrics as M
from fleetlens.operators.capacity import distinct_files, volumes_in_use
from fleetlens.operators.sessions import blocking_summary, distinct_sessions, latest_snapshots
from fleetlens.plans.capacity import _MATCH_CTE
from fleetlens.plans.fleet import message_errors
from fleetlens.session import run_dir
from fleetlens.sources.sinks import write_lines
from fleetlens.sources.tables import Tables, table_path


def priority_items(spark: SparkSession, root: str) -> DataFrame:
    """Order count and total value per order priority, as ``orders[priority,measure]`` items.

    Prices are rounded to cents before summing, and the sum is an exact decimal.
    """
    orders = Tables(spark, root).orders
    agg = orders.groupBy(F.col("o_orderpriority").alias("priority")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.round("o_totalprice", 2).cast("decimal(18,2)")).alias("total_price"),
    )
    return M.to_items(agg, "orders[?priority,?]").select("key", "value")


PRIORITY_ITEMS_SQL = """
WITH g AS (
  SELECT o_orderpriority AS p, count(*) AS order_count,
         sum(CAST(round(o_totalprice, 2) AS DECIMAL(18,2))) AS total_price
  FROM orders GROUP BY o_orderpriority)
SELECT 'orders[' || coalesce(nullif(p, ''), '0') || ',order_count]' AS key,
       CAST(order_count AS VARCHAR) AS value FROM g
UNION ALL
SELECT 'orders[' || coalesce(nullif(p, ''), '0') || ',total_price]',
       CASE WHEN total_price IS NULL OR total_price = 0 THEN '0' ELSE CAST(total_price AS VARCHAR) END FROM g
"""


def _hosts(spark: SparkSession, root: str) -> DataFrame:
    """Registered servers with their monitoring host name."""
    return Tables(spark, root).fleet_servers.select("server_id", host_of("server_name").alias("host"))


_HOST = "replace(trim(s.server_name), chr(92), ' ')"


def metric_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Free, total and system flag of every registered server's volumes as ``vfs.fs[name,column]`` items."""
    t = Tables(spark, root)
    src = t.volumes.join(_hosts(spark, root), "server_id")
    return M.to_items(src, "vfs.fs[?name,?]", host="host", columns=["name", "free_bytes", "total_bytes", "is_system"])


METRIC_UNPIVOT_SQL = """
WITH v AS (SELECT """ + _HOST + """ AS host, CASE WHEN v.name IS NULL OR v.name = '' THEN '0' ELSE v.name END AS n, v.*
           FROM volumes v JOIN fleet_servers s ON v.server_id = s.server_id)
SELECT host, 'vfs.fs[' || n || ',free_bytes]' AS key,
       CASE WHEN free_bytes IS NULL OR free_bytes = 0 THEN '0' ELSE CAST(free_bytes AS VARCHAR) END AS value FROM v
UNION ALL SELECT host, 'vfs.fs[' || n || ',total_bytes]',
       CASE WHEN total_bytes IS NULL OR total_bytes = 0 THEN '0' ELSE CAST(total_bytes AS VARCHAR) END FROM v
UNION ALL SELECT host, 'vfs.fs[' || n || ',is_system]', CASE WHEN is_system THEN 'True' ELSE '0' END FROM v
"""


def discovery_json(spark: SparkSession, root: str) -> DataFrame:
    """One discovery document of fixed volumes (name and label) per server."""
    v = Tables(spark, root).volumes.where(F.col("drive_type") == 3)
    return M.discovery_json(v, ["server_id"], ["name", "label"], order=["name", "label"])


DISCOVERY_JSON_SQL = """
SELECT server_id,
       '{"data":[' || string_agg(json_object('{#LABEL}', coalesce(label, ''), '{#NAME}', coalesce(name, ''))::VARCHAR, ','
                                 ORDER BY name NULLS FIRST, label NULLS FIRST) || ']}' AS doc
FROM volumes WHERE drive_type = 3 GROUP BY server_id
"""


def _file_sizes(spark: SparkSession, root: str) -> DataFrame:
    files = distinct_files(Tables(spark, root).db_files).join(_hosts(spark, root), "server_id")
    return files


def _session_counts(spark: SparkSession, root: str) -> DataFrame:
    latest = distinct_sessions(latest_snapshots(Tables(spark, root).session_snapshots))
    b = F.col("blocking_session_id")
    return latest.join(_hosts(spark, root), "server_id").groupBy("server_id", "host").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(b.isNotNull() & (b != 0)).alias("blocked")
    ).drop("server_id")


def standard_metrics(spark: SparkSession, root: str) -> list[M.Metric]:
    """The standard definition set: per-database files, latest-snapshot sessions, and a broken one."""
    files = _file_sizes(spark, root).groupBy("server_id", "host", "database_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_pages").alias("size_pages")
    ).drop("server_id")
    return [
        M.Metric("mssql.files[?database_name,?]", files),
        M.Metric("mssql.sessions[?]", lambda s: _session_counts(s, root)),
        M.Metric("mssql.broken[?]", lambda s: Tables(s, root).db_files.select("server_id", "no_such_column")),
    ]


def metric_collect(spark: SparkSession, root: str) -> DataFrame:
    """Merged metric definitions evaluated into one batch; a failing definition becomes an error row."""
    defs = [M.Metric(m.key, m.source) for m in standard_metrics(spark, root)]
    return M.collect_metrics(spark, defs[:2], defs[2:])


def metric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Key and value roles of the listed columns of the database-file metric source."""
    # the columns that the file has, not those that are declared for it
    files = spark.read.parquet(table_path(root, "db_files"))
    return M.metric_columns(files, "mssql.file[?database_name,?logical_name,?]",
                            ["database_name", "logical_name", "size_pages", "used_pages"])


METRIC_COLUMNS_SQL = """
SELECT * FROM (VALUES ('database_name', 'key', 0), ('logical_name', 'key', 1), ('size_pages', 'value', 2),
                      ('used_pages', 'value', 3)) AS t(column_name, role, position)
"""


def long_waits(spark: SparkSession, root: str, min_wait_ms: int = 1000) -> DataFrame:
    """Custom source: per host, sessions of the latest snapshot waiting at least ``min_wait_ms``."""
    latest = distinct_sessions(latest_snapshots(Tables(spark, root).session_snapshots))
    return latest.join(_hosts(spark, root), "server_id").groupBy("server_id", "host").agg(
        F.count_if(F.col("wait_ms") >= min_wait_ms).alias("n")
    ).drop("server_id")


def metric_custom_source(spark: SparkSession, root: str) -> DataFrame:
    """``mssql.longwaits`` per host from a parameterised custom source returning one scalar."""
    metric = M.Metric("mssql.longwaits", lambda s, min_wait_ms: long_waits(s, root, min_wait_ms),
                      params={"min_wait_ms": 1000})
    return M.metric_items(spark, metric).select("host", "key", "value")


METRIC_CUSTOM_SOURCE_SQL = """
WITH l AS (SELECT * FROM session_snapshots x
           WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM session_snapshots y WHERE y.server_id = x.server_id))
SELECT """ + _HOST + """ AS host, 'mssql.longwaits' AS key,
       CAST(count(*) FILTER (WHERE l.wait_ms >= 1000) AS VARCHAR) AS value
FROM l JOIN fleet_servers s ON l.server_id = s.server_id GROUP BY l.server_id, s.server_name
"""


def volume_free_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sender input lines ``- vfs.fs.free[name] bytes`` for fixed volumes of registered servers."""
    v = Tables(spark, root).volumes.where(F.col("drive_type") == 3).join(_hosts(spark, root), "server_id")
    items = M.to_items(v.withColumnRenamed("free_bytes", "free"), "vfs.fs.?[?name]", host="host", columns=["name", "free"])
    return M.sender_lines(items)


def metric_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sender input lines for volume free space, written as one text file per host."""
    lines = volume_free_lines(spark, root).persist()
    write_lines(lines, run_dir(spark, "metric_lines") + "/lines")
    return lines


def _sender_quote(x: str) -> str:
    esc = f"replace(replace({x}, chr(92), chr(92) || chr(92)), '\"', chr(92) || '\"')"
    return f"CASE WHEN contains({x}, ' ') OR contains({x}, '\"') THEN '\"' || {esc} || '\"' ELSE {x} END"


METRIC_LINES_SQL = """
WITH i AS (SELECT """ + _HOST + """ AS host, 'vfs.fs.free[' || CASE WHEN v.name IS NULL OR v.name = '' THEN '0' ELSE v.name END || ']' AS k,
                  CASE WHEN free_bytes IS NULL OR free_bytes = 0 THEN '0' ELSE CAST(free_bytes AS VARCHAR) END AS val
           FROM volumes v JOIN fleet_servers s ON v.server_id = s.server_id WHERE v.drive_type = 3)
SELECT host, '- ' || """ + _sender_quote("k") + """ || ' ' || """ + _sender_quote("val") + """ AS line FROM i
"""


def collection_definitions(spark: SparkSession, root: str) -> list[M.Metric]:
    """Per-database size metrics and the per-host database discovery document."""
    files = _file_sizes(spark, root)
    sizes = files.groupBy("host", "database_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_pages").alias("size_pages"), F.sum("used_pages").alias("used_pages")
    )
    names = files.select("host", "database_name").distinct()
    return [
        M.Metric("mssql.db[?database_name,?]", sizes),
        M.Metric("mssql.db.discovery", names, columns=("database_name",), discovery=True),
    ]


def metric_collection(spark: SparkSession, root: str) -> DataFrame:
    """Database size items and discovery documents for every host, written as sender input files."""
    items = M.collect_metrics(spark, collection_definitions(spark, root), check=True).persist()
    out = run_dir(spark, "metric_collection")
    good = items.where(F.col("error").isNull()).select("host", "key", "value")
    write_lines(M.sender_lines(good), out + "/lines")
    items.where(F.col("error").isNotNull()).write.mode("errorifexists").json(out + "/errors")
    return good


METRIC_COLLECTION_SQL = """
WITH f AS (SELECT DISTINCT f.*, """ + _HOST + """ AS host FROM db_files f JOIN fleet_servers s ON f.server_id = s.server_id),
g AS (SELECT host, database_name, count(*) AS files, sum(size_pages) AS size_pages, sum(used_pages) AS used_pages
      FROM (SELECT DISTINCT server_id, database_name, file_id, host, size_pages, used_pages FROM f) GROUP BY ALL),
n AS (SELECT DISTINCT host, database_name FROM f)
SELECT host, 'mssql.db[' || database_name || ',files]' AS key, CAST(files AS VARCHAR) AS value FROM g
UNION ALL SELECT host, 'mssql.db[' || database_name || ',size_pages]',
                 CASE WHEN size_pages IS NULL OR size_pages = 0 THEN '0' ELSE CAST(size_pages AS VARCHAR) END FROM g
UNION ALL SELECT host, 'mssql.db[' || database_name || ',used_pages]',
                 CASE WHEN used_pages IS NULL OR used_pages = 0 THEN '0' ELSE CAST(used_pages AS VARCHAR) END FROM g
UNION ALL SELECT host, 'mssql.db.discovery',
                 '{"data":[' || string_agg(json_object('{#DATABASE_NAME}', database_name)::VARCHAR, ',' ORDER BY database_name) || ']}'
          FROM n GROUP BY host
"""

# The time backup ages are measured at.
BACKUP_AGE_AT = "2026-07-01 00:00:00"


def backup_age_items(spark: SparkSession, root: str) -> DataFrame:
    """``mssql.backup.age[db]``: seconds from each database's newest backup to the as-of time."""
    b = Tables(spark, root).backup_files.where(F.col("last_write_time").isNotNull())
    newest = b.groupBy("server_id", "database_name").agg(F.max("last_write_time").alias("t"))
    ref = F.lit(BACKUP_AGE_AT).cast("timestamp_ntz")
    # a difference of wall-clock times, so no time zone has a say in it
    age = (ref - F.col("t")).cast("interval second").cast("decimal(20,6)")
    src = newest.join(_hosts(spark, root), "server_id").select("host", "database_name", F.floor(age).cast("bigint").alias("age"))
    return M.to_items(src, "mssql.backup.age[?database_name]", host="host", columns=["database_name", "age"])


BACKUP_AGE_ITEMS_SQL = """
WITH n AS (SELECT server_id, database_name, max(last_write_time) AS t FROM backup_files
           WHERE last_write_time IS NOT NULL GROUP BY ALL)
SELECT """ + _HOST + """ AS host, 'mssql.backup.age[' || n.database_name || ']' AS key,
       CAST(CAST(floor(epoch(TIMESTAMP '2026-07-01 00:00:00') - epoch(n.t)) AS BIGINT) AS VARCHAR) AS value
FROM n JOIN fleet_servers s ON n.server_id = s.server_id
"""


def blocking_items(spark: SparkSession, root: str) -> DataFrame:
    """``mssql.blocking[heads|blocked|top]`` per host from each server's latest snapshot."""
    summary = blocking_summary(Tables(spark, root).session_snapshots).join(_hosts(spark, root), "server_id")
    return M.to_items(summary, "mssql.blocking[?]", host="host", columns=["heads", "blocked", "top"])


def log_error_items(spark: SparkSession, root: str) -> DataFrame:
    """``mssql.messages[total|errors]`` per target host from server messages."""
    m = message_errors(spark, root).withColumnRenamed("target", "server_id").join(_hosts(spark, root), "server_id")
    return M.to_items(m.withColumnRenamed("messages", "total"), "mssql.messages[?]", host="host", columns=["total", "errors"])


LOG_ERROR_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, seq) * FROM op_logs),
m AS (SELECT server_id, count(*) AS total, count(*) FILTER (WHERE severity >= 11) AS errors FROM l
      WHERE severity IS NOT NULL AND server_id IS NOT NULL GROUP BY 1)
SELECT """ + _HOST + """ AS host, 'mssql.messages[total]' AS key, CAST(total AS VARCHAR) AS value
FROM m JOIN fleet_servers s ON m.server_id = s.server_id
UNION ALL
SELECT """ + _HOST + """, 'mssql.messages[errors]', CAST(errors AS VARCHAR) FROM m JOIN fleet_servers s ON m.server_id = s.server_id
"""


def volume_free_items(spark: SparkSession, root: str) -> DataFrame:
    """``vfs.fs.free[volume]`` and ``vfs.fs.dbfiles[volume]`` for every volume holding database files."""
    t = Tables(spark, root)
    v = volumes_in_use(t.db_files, t.volumes).join(_hosts(spark, root), "server_id")
    v = v.select("host", "volume_name", F.col("free_bytes").alias("free"), F.col("file_count").alias("dbfiles"))
    return M.to_items(v, "vfs.fs.?[?volume_name]", host="host", columns=["volume_name", "free", "dbfiles"])


BLOCKING_ITEMS_SQL = """
WITH RECURSIVE ls AS (SELECT DISTINCT ON (server_id, snapshot_ts, session_id) * FROM session_snapshots x
           WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM session_snapshots y WHERE y.server_id = x.server_id)),
link AS (SELECT server_id, session_id AS y, blocking_session_id AS x FROM ls
         WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0 AND blocking_session_id <> session_id),
reach(server_id, y, x) AS (
  SELECT server_id, y, x FROM link
  UNION
  SELECT r.server_id, r.y, l.x FROM reach r JOIN link l ON l.server_id = r.server_id AND l.y = r.x),
bc AS (SELECT server_id, x AS session_id, count(DISTINCT y) FILTER (WHERE y <> x) AS n FROM reach GROUP BY ALL),
per AS (SELECT s.server_id,
          (SELECT count(*) FROM bc WHERE bc.server_id = s.server_id AND bc.n >= 1
             AND NOT EXISTS (SELECT 1 FROM link l WHERE l.server_id = bc.server_id AND l.y = bc.session_id)) AS heads,
          (SELECT count(*) FROM link l WHERE l.server_id = s.server_id) AS blocked,
          coalesce((SELECT max(n) FROM bc WHERE bc.server_id = s.server_id AND bc.n >= 1), 0) AS top
        FROM (SELECT DISTINCT server_id FROM ls) s)
SELECT """ + _HOST + """ AS host, 'mssql.blocking[heads]' AS key, CAST(heads AS VARCHAR) AS value
FROM per JOIN fleet_servers s ON per.server_id = s.server_id
UNION ALL SELECT """ + _HOST + """, 'mssql.blocking[blocked]', CAST(blocked AS VARCHAR)
FROM per JOIN fleet_servers s ON per.server_id = s.server_id
UNION ALL SELECT """ + _HOST + """, 'mssql.blocking[top]', CAST(top AS VARCHAR)
FROM per JOIN fleet_servers s ON per.server_id = s.server_id
"""

VOLUME_FREE_ITEMS_SQL = "WITH " + _MATCH_CTE + """,
u AS (SELECT server_id, vn, max(free_bytes) AS fb, count(*) AS n FROM fm WHERE vn IS NOT NULL GROUP BY ALL)
SELECT """ + _HOST + """ AS host, 'vfs.fs.free[' || vn || ']' AS key,
       CASE WHEN fb IS NULL OR fb = 0 THEN '0' ELSE CAST(fb AS VARCHAR) END AS value
FROM u JOIN fleet_servers s ON u.server_id = s.server_id
UNION ALL SELECT """ + _HOST + """, 'vfs.fs.dbfiles[' || vn || ']', CAST(n AS VARCHAR)
FROM u JOIN fleet_servers s ON u.server_id = s.server_id
"""
