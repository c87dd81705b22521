"""Capacity jobs over file and volume snapshots: inventory, shrink plans and free space."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import capacity as C
from fleetlens.session import run_dir
from fleetlens.sources.sinks import write_per_key
from fleetlens.sources.tables import Tables

# Wildcards of the standard placement policy: every volume is allowed, D: and E: hold data
# files, L: and T: hold log files.
ALLOWED_PATTERNS = ("*",)
DATA_PATTERNS = ("D:\\*", "E:\\*")
LOG_PATTERNS = ("L:\\*", "T:\\*")


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Database files with one-letter types and sizes in bytes."""
    return C.file_inventory(Tables(spark, root).db_files)


FILE_INVENTORY_SQL = """
SELECT DISTINCT server_id, database_name, file_id, logical_name, physical_name,
       CASE type_code WHEN 0 THEN 'D' WHEN 1 THEN 'L' WHEN 2 THEN 'S' WHEN 4 THEN 'F' END AS file_type,
       size_pages * 8192 AS size_bytes, used_pages * 8192 AS used_bytes
FROM db_files
"""


def file_space_union(spark: SparkSession, root: str) -> DataFrame:
    """Every database's file usage across the fleet, tagged with its database name."""
    return C.file_space(Tables(spark, root).db_files)


FILE_SPACE_UNION_SQL = """
SELECT DISTINCT server_id, database_name, file_id, logical_name, type_desc, size_pages, used_pages,
       size_pages - used_pages AS free_pages
FROM db_files
"""


def shrink_rank(spark: SparkSession, root: str) -> DataFrame:
    """Files ranked for shrinking per server, kept when at least 128 pages are free."""
    ranked = C.rank_files(Tables(spark, root).db_files, min_free_pages=128)
    return ranked.select(*C.FILE_KEY, "type_desc", "free_pages", F.col("rank").cast("int"))


SHRINK_RANK_SQL = """
WITH f AS (SELECT DISTINCT * FROM db_files),
r AS (
  SELECT server_id, database_name, file_id, type_desc, size_pages - used_pages AS free_pages,
         CAST(row_number() OVER (PARTITION BY server_id
              ORDER BY CASE WHEN type_code = 1 THEN 0 ELSE 1 END, size_pages - used_pages ASC NULLS LAST,
                       database_name, file_id) AS INTEGER) AS rank
  FROM f)
SELECT * FROM r WHERE free_pages >= 128
"""


def shrink_plan(spark: SparkSession, root: str) -> DataFrame:
    """Shrink statements and free megabytes for every ranked file, without running them."""
    ranked = C.rank_files(Tables(spark, root).db_files, min_free_pages=128)
    return C.shrink_plan(ranked).withColumn("rank", F.col("rank").cast("int"))


SHRINK_PLAN_SQL = """
WITH f AS (SELECT DISTINCT * FROM db_files),
r AS (
  SELECT server_id, database_name, file_id, logical_name, type_desc, size_pages - used_pages AS free_pages,
         CAST(row_number() OVER (PARTITION BY server_id
              ORDER BY CASE WHEN type_code = 1 THEN 0 ELSE 1 END, size_pages - used_pages ASC NULLS LAST,
                       database_name, file_id) AS INTEGER) AS rank
  FROM f)
SELECT server_id, database_name, file_id, rank, CAST(free_pages AS DOUBLE) / 128 AS free_mb,
       CASE type_desc
         WHEN 'ROWS' THEN 'DBCC SHRINKFILE([' || replace(logical_name, ']', ']]') || '],1,NOTRUNCATE);DBCC SHRINKFILE(['
                          || replace(logical_name, ']', ']]') || '],1,TRUNCATEONLY);'
         WHEN 'LOG' THEN 'DBCC SHRINKFILE([' || replace(logical_name, ']', ']]') || '],1)' END AS action
FROM r WHERE free_pages >= 128
"""


def write_shrink_commands(taken: DataFrame, path: str) -> None:
    """One command file per server under ``path/server_id=..``: volume by volume, files in rank order.

    Each command starts by changing to the file's database. The commands are only written, never run.
    """
    action = C.shrink_plan(taken).select(*C.FILE_KEY, "action")
    use = F.concat(F.lit("USE ["), F.replace("database_name", F.lit("]"), F.lit("]]")), F.lit("];"))
    commands = (taken.join(action, C.FILE_KEY).withColumn("command", F.concat(use, "action"))
                .repartition("server_id").sortWithinPartitions("server_id", "volume_name", "rank")
                .select("server_id", "command"))
    write_per_key(commands, path, ["server_id"], "text")


def shrink_to_target(spark: SparkSession, root: str) -> DataFrame:
    """Volumes with less than a fifth free, and whether shrinking their files by rank would free enough."""
    t = Tables(spark, root)
    short = C.short_volumes(t.volumes)
    taken = C.files_to_shrink(t.db_files, t.volumes, short)
    write_shrink_commands(taken, os.path.join(run_dir(spark, "shrink_to_target"), "commands"))
    return C.shrink_outcome(short, taken)


def file_volume_match(spark: SparkSession, root: str) -> DataFrame:
    """Each file's volume: the longest volume name that prefixes its path, nested mounts included."""
    t = Tables(spark, root)
    files = C.distinct_files(t.db_files).select(*C.FILE_KEY, "physical_name")
    return C.match_volume(files, t.volumes).select(*C.FILE_KEY, "volume_name")


_MATCH_CTE = """
f AS (SELECT DISTINCT server_id, database_name, file_id, physical_name, type_code, size_pages FROM db_files),
v AS (SELECT server_id, CASE WHEN suffix(name, chr(92)) THEN name ELSE name || chr(92) END AS vn, free_bytes
      FROM volumes),
m AS (
  SELECT f.*, v.vn, v.free_bytes,
         row_number() OVER (PARTITION BY f.server_id, f.database_name, f.file_id
                            ORDER BY length(v.vn) DESC NULLS LAST, v.vn, v.free_bytes) AS rn
  FROM f LEFT JOIN v ON f.server_id = v.server_id AND starts_with(lower(f.physical_name), lower(v.vn))),
fm AS (SELECT * FROM m WHERE rn = 1)
"""

FILE_VOLUME_MATCH_SQL = "WITH " + _MATCH_CTE + """
SELECT server_id, database_name, file_id, vn AS volume_name FROM fm
"""


SHRINK_TO_TARGET_SQL = "WITH " + _MATCH_CTE + """,
r AS (
  SELECT server_id, database_name, file_id, type_code, size_pages - used_pages AS free_pages,
         row_number() OVER (PARTITION BY server_id
              ORDER BY CASE WHEN type_code = 1 THEN 0 ELSE 1 END, size_pages - used_pages ASC NULLS LAST,
                       database_name, file_id) AS rank
  FROM (SELECT DISTINCT * FROM db_files)),
s AS (SELECT DISTINCT server_id, CASE WHEN suffix(name, chr(92)) THEN name ELSE name || chr(92) END AS vn,
             (total_bytes + 4) // 5 - free_bytes AS needed
      FROM volumes WHERE drive_type = 3 AND free_bytes IS NOT NULL AND free_bytes * 5 < total_bytes),
c AS (SELECT s.*, r.free_pages * 8192 AS freed,
             coalesce(sum(r.free_pages * 8192) OVER (PARTITION BY s.server_id, s.vn ORDER BY r.rank
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM s JOIN fm ON fm.server_id = s.server_id AND fm.vn = s.vn
      JOIN r ON r.server_id = fm.server_id AND r.database_name = fm.database_name AND r.file_id = fm.file_id
      WHERE r.free_pages >= 128 AND r.type_code IN (0, 1)),
g AS (SELECT server_id, vn, count(*) AS files, sum(freed) AS freed FROM c WHERE before < needed GROUP BY ALL)
SELECT s.server_id, s.vn AS volume_name, s.needed AS needed_bytes, coalesce(g.files, 0) AS files,
       CAST(coalesce(g.freed, 0) AS BIGINT) AS freed_bytes, coalesce(g.freed, 0) >= s.needed AS reached
FROM s LEFT JOIN g ON g.server_id = s.server_id AND g.vn = s.vn
"""


def volume_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Distinct volumes that hold database files, with free bytes and file counts."""
    t = Tables(spark, root)
    return C.volumes_in_use(t.db_files, t.volumes)


VOLUME_DISCOVERY_SQL = "WITH " + _MATCH_CTE + """
SELECT server_id, vn AS volume_name, max(free_bytes) AS free_bytes, count(*) AS file_count
FROM fm WHERE vn IS NOT NULL GROUP BY server_id, vn
"""


def volume_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Volumes eligible for restored files, tagged for data or log files."""
    return C.eligible_volumes(Tables(spark, root).volumes, ALLOWED_PATTERNS, DATA_PATTERNS, LOG_PATTERNS)


VOLUME_ELIGIBILITY_SQL = """
WITH v AS (SELECT *, CASE WHEN suffix(name, chr(92)) THEN name ELSE name || chr(92) END AS vn FROM volumes)
SELECT server_id, vn AS name, free_bytes,
       list_filter([CASE WHEN lower(vn) LIKE 'd:' || chr(92) || '%' OR lower(vn) LIKE 'e:' || chr(92) || '%' THEN 'D' END,
                    CASE WHEN lower(vn) LIKE 'l:' || chr(92) || '%' OR lower(vn) LIKE 't:' || chr(92) || '%' THEN 'L' END],
                   lambda x: x IS NOT NULL) AS tags
FROM v WHERE drive_type = 3 AND NOT is_system AND NOT is_boot
"""


def volume_reclaim(spark: SparkSession, root: str) -> DataFrame:
    """Fixed volumes' free space with the size of user-database files about to be replaced added back."""
    t = Tables(spark, root)
    return C.effective_free(t.db_files, t.volumes)


VOLUME_RECLAIM_SQL = "WITH " + _MATCH_CTE + """,
r AS (SELECT server_id, vn, sum(size_pages * 8192) AS reclaim FROM fm
      WHERE vn IS NOT NULL AND database_name NOT IN ('master', 'model', 'msdb', 'tempdb') GROUP BY ALL)
SELECT v.server_id, v.vn AS volume_name, v.free_bytes, CAST(coalesce(r.reclaim, 0) AS BIGINT) AS reclaim_bytes,
       v.free_bytes + CAST(coalesce(r.reclaim, 0) AS BIGINT) AS effective_free_bytes
FROM (SELECT *, CASE WHEN suffix(name, chr(92)) THEN name ELSE name || chr(92) END AS vn FROM volumes WHERE drive_type = 3) v
LEFT JOIN r ON v.server_id = r.server_id AND v.vn = r.vn
"""


def capacity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per server: free space on fixed volumes, bytes held by files, free inside them and log bytes."""
    t = Tables(spark, root)
    return C.capacity_report(t.fleet_servers, t.db_files, t.volumes)


CAPACITY_REPORT_SQL = """
WITH v AS (SELECT server_id, count(*) AS n, sum(free_bytes) AS fb FROM volumes WHERE drive_type = 3 GROUP BY 1),
f AS (SELECT server_id, sum(size_pages * 8192) AS fbytes, sum((size_pages - used_pages) * 8192) AS ffree,
             sum(CASE WHEN type_code = 1 THEN size_pages * 8192 END) AS lb
      FROM (SELECT DISTINCT * FROM db_files) GROUP BY 1)
SELECT s.server_id, CAST(coalesce(v.n, 0) AS BIGINT) AS fixed_volumes, CAST(coalesce(v.fb, 0) AS BIGINT) AS free_bytes,
       CAST(coalesce(f.fbytes, 0) AS BIGINT) AS file_bytes, CAST(coalesce(f.ffree, 0) AS BIGINT) AS file_free_bytes,
       CAST(coalesce(f.lb, 0) AS BIGINT) AS log_bytes
FROM fleet_servers s LEFT JOIN v ON s.server_id = v.server_id LEFT JOIN f ON s.server_id = f.server_id
"""


# Quantiles of the fleet's free-space fraction, and the accuracy of their sketch (rank error about
# 1 / accuracy).
FREE_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def volume_free_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate fleet-wide quantiles of the free fraction of fixed volumes.

    One pass with a mergeable quantile sketch; the rank error is about one in ten thousand.
    """
    v = Tables(spark, root).volumes.where(
        (F.col("drive_type") == 3) & F.col("free_bytes").isNotNull() & (F.col("total_bytes") > 0)
    )
    frac = F.col("free_bytes").cast("double") / F.col("total_bytes").cast("double")
    qs = v.agg(F.percentile_approx(frac, list(FREE_QUANTILES), QUANTILE_ACCURACY).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in FREE_QUANTILES]), F.col("i") + 1).alias("q"), "value"
    )
