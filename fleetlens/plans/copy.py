"""Copy jobs: fleet snapshot tables copied to a new folder, scripts applied to a copy, SQL batches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import run_dir
from fleetlens.sources.copy import PostScript, apply_post_sql, copy_tables as copy_op
from fleetlens.sources.query import query, query_many, register_tables
from fleetlens.sources.tables import FLEET_TABLES


def copy_tables(spark: SparkSession, root: str) -> DataFrame:
    """All twelve fleet snapshot tables copied to an empty destination folder."""
    return copy_op(spark, root, os.path.join(run_dir(spark, "copy_tables"), "dest"), FLEET_TABLES)


COPY_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS source_rows, count(*) AS dest_rows, 'copied' AS action FROM {t}"
    for t in FLEET_TABLES
)

# Scripts applied after the standard copy, in name order.
POST_SCRIPTS = (
    PostScript("01_user_files", "db_files",
               "SELECT * FROM db_files WHERE database_name NOT IN ('master', 'model', 'msdb', 'tempdb')"),
    PostScript("02_broken", "db_files", "SELECT no_such_column FROM db_files"),
    PostScript("03_fixed_volumes", "volumes", "SELECT * FROM volumes WHERE drive_type = 3"),
)


def copy_post_sql(spark: SparkSession, root: str, on_error: str = "SkipErrors") -> DataFrame:
    """Files and volumes copied, then the post-copy scripts applied to the copy under an error policy."""
    dest = os.path.join(run_dir(spark, "copy_post_sql"), "copy")
    tables = ("db_files", "volumes")
    copy_op(spark, root, dest, tables)
    return apply_post_sql(spark, dest, tables, POST_SCRIPTS, on_error)


COPY_POST_SQL_SQL = """
SELECT '01_user_files' AS script_name, 'ok' AS status,
       (SELECT count(*) FROM db_files WHERE database_name NOT IN ('master', 'model', 'msdb', 'tempdb')) AS rows_after
UNION ALL SELECT '02_broken', 'failed', NULL
UNION ALL SELECT '03_fixed_volumes', 'ok', (SELECT count(*) FROM volumes WHERE drive_type = 3)
"""

# The statements of the standard multi-result batch; the second names a missing table.
BATCH_STATEMENTS = (
    "SELECT count(*) AS n FROM fleet_servers",
    "SELECT * FROM no_such_table",
    "SELECT server_id, max(snapshot_ts) AS latest FROM session_snapshots GROUP BY server_id",
)


def query_multi_result(spark: SparkSession, root: str) -> DataFrame:
    """Three statements run in order, each result kept, going on past the failing one."""
    register_tables(spark, root, ("fleet_servers", "session_snapshots"))
    status, _ = query_many(spark, BATCH_STATEMENTS)
    return status.select("result_index", "ok", "row_count")


QUERY_MULTI_RESULT_SQL = """
SELECT 0 AS result_index, true AS ok, 1 AS row_count
UNION ALL SELECT 1, false, NULL
UNION ALL SELECT 2, true, (SELECT count(DISTINCT server_id) FROM session_snapshots)
"""

# SQL of the standard single query: database files and pages per server.
SERVER_FILES_SQL = """
SELECT server_id, count(*) AS file_count, sum(size_pages) AS size_pages FROM db_files GROUP BY server_id
"""


def query_source(spark: SparkSession, root: str) -> DataFrame:
    """The standard single query, run as SQL text over the snapshot tables."""
    register_tables(spark, root, ("db_files",))
    return query(spark, SERVER_FILES_SQL)


QUERY_SOURCE_SQL = SERVER_FILES_SQL
