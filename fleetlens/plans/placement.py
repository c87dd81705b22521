"""Copy-planning jobs: file placement strategies, restore paths, backup choice and manifests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import capacity as C
from fleetlens.operators import copy_plan as CP
from fleetlens.operators import placement as P
from fleetlens.plans.capacity import ALLOWED_PATTERNS, DATA_PATTERNS, LOG_PATTERNS
from fleetlens.sources.literals import rows_frame
from fleetlens.sources.tables import Tables

# The database copied by the placement examples, and its manual file map (logical name to path).
COPY_DATABASE = "Billing"
MANUAL_MAP = {"Billing": "E:\\SQLData\\Billing.mdf", "Billing_log": "L:\\SQLLogs\\Billing_log.ldf"}

# Folder rules for restore paths (volume wildcard to folder) and the folder used without a rule.
FOLDER_RULES = {"D:\\*": "SQLData\\", "L:\\*": "SQLLogs\\", "*\\mnt\\*": "MountData\\"}
DEFAULT_FOLDER = "Restore\\"

# Recent-backup choice: name mask and the oldest write time accepted.
RECENT_MASK = "*.FORCOPY.bak"
RECENT_SINCE = dt.datetime(2026, 3, 1)

# Copy-backup manifest: shared folder and the time stamped into file names.
BACKUP_FOLDER = "\\\\backupstore01\\copies\\"
BACKUP_AT = dt.datetime(2026, 7, 1, 2, 0, 0)

_USER_DB = "database_name NOT IN ('master', 'model', 'msdb', 'tempdb')"


def place_manual(spark: SparkSession, root: str) -> DataFrame:
    """Files of every server's Billing database placed by the manual map; unmapped files are errors."""
    t = Tables(spark, root)
    files = C.distinct_files(t.db_files).where(F.col("database_name") == COPY_DATABASE)
    mapping = rows_frame(spark, list(MANUAL_MAP.items()), "logical_name string, restore_path string")
    placed = P.place_manual(files, mapping)
    return placed.select("server_id", "file_id", "logical_name", "restore_path", "error", "job_failed")


PLACE_MANUAL_SQL = """
WITH f AS (SELECT DISTINCT server_id, database_name, file_id, logical_name FROM db_files WHERE database_name = 'Billing'),
m AS (SELECT *, CASE lower(logical_name) WHEN 'billing' THEN 'E:' || chr(92) || 'SQLData' || chr(92) || 'Billing.mdf'
                 WHEN 'billing_log' THEN 'L:' || chr(92) || 'SQLLogs' || chr(92) || 'Billing_log.ldf' END AS restore_path FROM f)
SELECT server_id, file_id, logical_name, restore_path, CASE WHEN restore_path IS NULL THEN 'no mapping' END AS error,
       bool_or(restore_path IS NULL) OVER (PARTITION BY server_id, database_name) AS job_failed
FROM m
"""


def place_existing(spark: SparkSession, root: str) -> DataFrame:
    """Billing restored over the next server's Billing, into the folders of its existing files."""
    t = Tables(spark, root)
    billing = C.distinct_files(t.db_files).where(F.col("database_name") == COPY_DATABASE)
    jobs = P.ring_jobs(billing)
    return P.place_existing(billing, billing, jobs)


PLACE_EXISTING_SQL = """
WITH f AS (SELECT DISTINCT server_id, file_id, logical_name, physical_name FROM db_files WHERE database_name = 'Billing'),
s AS (SELECT DISTINCT server_id FROM f),
j AS (SELECT server_id, coalesce(lead(server_id) OVER (ORDER BY server_id), min(server_id) OVER ()) AS dest_server_id FROM s),
d AS (SELECT server_id, lower(logical_name) AS ln, regexp_extract(physical_name, '^(.*' || chr(92) || chr(92) || ')', 1) AS folder FROM f)
SELECT f.server_id, f.file_id, j.dest_server_id, f.logical_name,
       coalesce((SELECT min(folder) FROM d WHERE d.server_id = j.dest_server_id AND d.ln = lower(f.logical_name)),
                (SELECT min(folder) FROM d WHERE d.server_id = j.dest_server_id)) AS folder,
       CASE WHEN (SELECT min(folder) FROM d WHERE d.server_id = j.dest_server_id AND d.ln = lower(f.logical_name)) IS NOT NULL
            THEN 'same name' ELSE 'fallback' END AS source
FROM f JOIN j ON f.server_id = j.server_id
"""


def place_round_robin(spark: SparkSession, root: str) -> DataFrame:
    """User-database files spread over each server's forced folders, ignoring size."""
    t = Tables(spark, root)
    files = C.user_files(t.db_files).select(*C.FILE_KEY)
    return P.place_round_robin(files, P.forced_folders(t.volumes))


PLACE_ROUND_ROBIN_SQL = """
WITH f AS (SELECT DISTINCT server_id, database_name, file_id FROM db_files WHERE """ + _USER_DB + """),
fk AS (SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY database_name, file_id) AS k FROM f),
v AS (SELECT DISTINCT server_id, CASE WHEN suffix(name, chr(92)) THEN name ELSE name || chr(92) END AS folder
      FROM volumes WHERE drive_type = 3 AND NOT is_system),
vj AS (SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY folder) AS j,
              count(*) OVER (PARTITION BY server_id) AS n FROM v)
SELECT fk.server_id, fk.database_name, fk.file_id, vj.folder
FROM fk LEFT JOIN vj ON fk.server_id = vj.server_id AND vj.j = ((fk.k - 1) % vj.n) + 1
"""


def place_biggest_first(spark: SparkSession, root: str) -> DataFrame:
    """User-database files placed biggest first on each server's eligible volumes."""
    t = Tables(spark, root)
    files = P.distinct_user_files(t.db_files)
    vols = C.eligible_volumes(t.volumes, ALLOWED_PATTERNS, DATA_PATTERNS, LOG_PATTERNS)
    return P.place_biggest_first(files, vols)


def restore_paths(spark: SparkSession, root: str) -> DataFrame:
    """Restore paths for every user-database file copied as '<name>_copy' on its own server."""
    t = Tables(spark, root)
    files = C.user_files(t.db_files).select(*C.FILE_KEY, "logical_name", "physical_name", "type_code")
    placed = C.match_volume(files, t.volumes)
    dest = F.concat(F.col("database_name"), F.lit("_copy"))
    out = P.restore_paths(placed, FOLDER_RULES, DEFAULT_FOLDER, dest)
    return out.select(*C.FILE_KEY, "restore_path", "error")


RESTORE_PATHS_SQL = """
WITH f AS (SELECT DISTINCT server_id, database_name, file_id, logical_name, physical_name, type_code FROM db_files
           WHERE """ + _USER_DB + """),
v AS (SELECT server_id, CASE WHEN suffix(name, chr(92)) THEN name ELSE name || chr(92) END AS vn FROM volumes),
m AS (SELECT f.*, v.vn, row_number() OVER (PARTITION BY f.server_id, f.database_name, f.file_id
                                           ORDER BY length(v.vn) DESC NULLS LAST, v.vn) AS rn
      FROM f LEFT JOIN v ON f.server_id = v.server_id AND starts_with(lower(f.physical_name), lower(v.vn))),
r AS (SELECT *, (CASE WHEN lower(vn) LIKE 'd:' || chr(92) || '%' THEN 1 ELSE 0 END)
              + (CASE WHEN lower(vn) LIKE 'l:' || chr(92) || '%' THEN 1 ELSE 0 END)
              + (CASE WHEN lower(vn) LIKE '%' || chr(92) || 'mnt' || chr(92) || '%' THEN 1 ELSE 0 END) AS hits,
              CASE WHEN lower(vn) LIKE 'd:' || chr(92) || '%' THEN 'SQLData' || chr(92)
                   WHEN lower(vn) LIKE 'l:' || chr(92) || '%' THEN 'SQLLogs' || chr(92)
                   WHEN lower(vn) LIKE '%' || chr(92) || 'mnt' || chr(92) || '%' THEN 'MountData' || chr(92)
                   ELSE 'Restore' || chr(92) END AS folder
      FROM m WHERE rn = 1)
SELECT server_id, database_name, file_id,
       CASE WHEN vn IS NOT NULL AND hits <= 1 THEN vn || folder || database_name || '_copy.' || replace(logical_name, chr(92), '_')
            || CASE WHEN type_code = 1 THEN '.ldf' WHEN type_code = 0 AND file_id = 1 THEN '.mdf' WHEN type_code = 0 THEN '.ndf'
                    WHEN type_code IN (2, 4) THEN '' ELSE '.unkext' END END AS restore_path,
       CASE WHEN vn IS NULL THEN 'no volume' WHEN hits > 1 THEN 'multiple mapped folders' END AS error
FROM r
"""


def latest_backup(spark: SparkSession, root: str) -> DataFrame:
    """Newest copy backup per database written since the first of March 2026."""
    return P.latest_backup(Tables(spark, root).backup_files, RECENT_MASK, F.lit(RECENT_SINCE).cast("timestamp_ntz"))


_LATEST_CTE = """
lb AS (SELECT server_id, database_name, file_name, folder, last_write_time FROM (
  SELECT *, row_number() OVER (PARTITION BY server_id, database_name ORDER BY last_write_time DESC, file_name, folder) AS rn
  FROM backup_files
  WHERE lower(file_name) LIKE '%.forcopy.bak' AND last_write_time >= TIMESTAMP '2026-03-01 00:00:00') WHERE rn = 1)
"""

LATEST_BACKUP_SQL = "WITH " + _LATEST_CTE + "SELECT * FROM lb"


def source_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Backup source of each user database's copy: the named backup, else the recent one."""
    t = Tables(spark, root)
    servers = t.fleet_servers
    jobs = C.user_files(t.db_files).select("server_id", "database_name").distinct().join(
        servers.select("server_id"), "server_id", "left_semi")
    named = servers.select("server_id", P.named_backup_prefix(F.col("server_name")).alias("__p"))
    b = t.backup_files.join(named, "server_id")
    e = b.where(F.lower("file_name") == F.lower(F.concat("__p", F.lit("."), F.col("database_name"), F.lit(".FORCOPY.bak"))))
    order = F.struct(F.col("last_write_time").isNull().alias("n"),
                     (F.lit("3000-01-01").cast("timestamp_ntz") - F.col("last_write_time")).alias("t"), "folder")
    e = e.groupBy("server_id", "database_name").agg(F.min_by("file_name", order).alias("file_name")).withColumn("source", F.lit("E"))
    r = P.latest_backup(t.backup_files, RECENT_MASK, F.lit(RECENT_SINCE).cast("timestamp_ntz")).select(
        "server_id", "database_name", "file_name").withColumn("source", F.lit("R"))
    return P.choose_source(jobs, e.unionByName(r), ["E", "R"], must_use=True)


SOURCE_FALLBACK_SQL = "WITH " + _LATEST_CTE + """,
jobs AS (SELECT DISTINCT server_id, database_name FROM db_files
         WHERE """ + _USER_DB + """ AND server_id IN (SELECT server_id FROM fleet_servers)),
p AS (SELECT server_id, replace(regexp_replace(trim(server_name), ',\\s*\\d*\\s*$', ''), chr(92), '_') AS p FROM fleet_servers),
e AS (SELECT server_id, database_name, file_name FROM (
  SELECT b.*, row_number() OVER (PARTITION BY b.server_id, b.database_name
                                 ORDER BY b.last_write_time DESC NULLS LAST, b.folder) AS rn
  FROM backup_files b JOIN p ON b.server_id = p.server_id
  WHERE lower(b.file_name) = lower(p.p || '.' || b.database_name || '.FORCOPY.bak')) WHERE rn = 1)
SELECT j.server_id, j.database_name,
       CASE WHEN e.file_name IS NOT NULL THEN 'E' WHEN lb.file_name IS NOT NULL THEN 'R' END AS source,
       coalesce(e.file_name, lb.file_name) AS file_name,
       CASE WHEN e.file_name IS NULL AND lb.file_name IS NULL THEN 'no source' END AS error
FROM jobs j
LEFT JOIN e ON j.server_id = e.server_id AND j.database_name = e.database_name
LEFT JOIN lb ON j.server_id = lb.server_id AND j.database_name = lb.database_name
"""


def backup_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Copy-backup manifest of every registered server's databases (except tempdb)."""
    t = Tables(spark, root)
    jobs = C.distinct_files(t.db_files).where(F.col("database_name") != "tempdb").select("server_id", "database_name").distinct()
    jobs = jobs.join(t.fleet_servers.select("server_id", "server_name", "product_version"), "server_id")
    return P.backup_manifest(jobs, BACKUP_FOLDER, BACKUP_AT.strftime("%Y-%m-%d-%H%M%S"))


BACKUP_MANIFEST_SQL = """
WITH j AS (SELECT DISTINCT f.server_id, f.database_name, s.server_name, s.product_version
           FROM db_files f JOIN fleet_servers s ON f.server_id = s.server_id WHERE f.database_name <> 'tempdb'),
v AS (SELECT *, CASE WHEN regexp_full_match(trim(product_version), '[0-9]+([.][0-9]+){0,3}')
                      AND list_bool_and(list_transform(string_split(trim(product_version), '.'),
                                                       lambda x: TRY_CAST(x AS INTEGER) IS NOT NULL))
                 THEN CAST(string_split(trim(product_version), '.')[1] AS INTEGER) END AS major,
             replace(trim(server_name) || '.' || database_name, chr(92), '_') AS p FROM j)
SELECT server_id, database_name, 'source' AS kind,
       chr(92) || chr(92) || 'backupstore01' || chr(92) || 'copies' || chr(92) || p || '.2026-07-01-020000.FORCOPY.bak' AS path,
       major > 8 AS copy_only, major >= 10 AS compression FROM v
UNION ALL
SELECT server_id, database_name, 'safety',
       chr(92) || chr(92) || 'backupstore01' || chr(92) || 'copies' || chr(92) || p || '.2026-07-01-020000.bak',
       major >= 9, major >= 10 FROM v
"""


def placement_report(spark: SparkSession, root: str) -> DataFrame:
    """Each copy job's placement strategy and every file's restore path or error, sorted by job and file."""
    t = Tables(spark, root)
    jobs = CP.choose_strategies(t.copy_jobs, t.fleet_servers, t.db_files, t.file_maps, t.folder_rules)
    eligible = C.eligible_volumes(t.volumes, ALLOWED_PATTERNS, DATA_PATTERNS, LOG_PATTERNS)
    plan = CP.plan_files(jobs, t.db_files, t.volumes, eligible, t.file_maps, t.folder_rules, DEFAULT_FOLDER)
    return plan.orderBy("job_id", "file_id")


def copy_plan(spark: SparkSession, root: str) -> DataFrame:
    """The fleet's copy plan: the backup to restore for each job, every file's restore path, and failures."""
    sources = source_fallback(spark, root).select(
        F.col("server_id").alias("source_server_id"), F.col("database_name").alias("source_database"),
        F.col("source").alias("backup_source"), F.col("file_name").alias("backup_file"))
    plan = placement_report(spark, root).join(sources, ["source_server_id", "source_database"], "left")
    no_backup = F.col("backup_file").isNull()
    return plan.withColumns({
        "error": F.coalesce("error", F.when(no_backup, "no backup")), "job_failed": F.col("job_failed") | no_backup,
    }).orderBy("job_id", "file_id")


def databases_without_backup(spark: SparkSession, root: str) -> DataFrame:
    """User databases of registered servers with no copy backup written since the cutoff.

    These are the copy jobs that would have to take a new backup; the check is an anti join
    of the databases against the recent copy backups.
    """
    t = Tables(spark, root)
    dbs = C.user_files(t.db_files).select("server_id", "database_name").distinct().join(
        t.fleet_servers.select("server_id"), "server_id", "left_semi")
    recent = P.latest_backup(t.backup_files, RECENT_MASK, F.lit(RECENT_SINCE).cast("timestamp_ntz"))
    return dbs.join(recent.select("server_id", "database_name"), ["server_id", "database_name"], "left_anti")


DATABASES_WITHOUT_BACKUP_SQL = "WITH " + _LATEST_CTE + """
SELECT DISTINCT server_id, database_name FROM db_files
WHERE """ + _USER_DB + """ AND server_id IN (SELECT server_id FROM fleet_servers)
  AND (server_id, database_name) NOT IN (SELECT (server_id, database_name) FROM lb)
"""


PLACE_BIGGEST_FIRST_SQL = """
WITH RECURSIVE
v AS (SELECT server_id, CASE WHEN suffix(name, chr(92)) THEN name ELSE name || chr(92) END AS vn, free_bytes
      FROM volumes WHERE drive_type = 3 AND NOT is_system AND NOT is_boot AND free_bytes IS NOT NULL),
vt AS (SELECT *, list_filter([CASE WHEN lower(vn) LIKE 'd:' || chr(92) || '%' OR lower(vn) LIKE 'e:' || chr(92) || '%' THEN 'D' END,
                              CASE WHEN lower(vn) LIKE 'l:' || chr(92) || '%' OR lower(vn) LIKE 't:' || chr(92) || '%' THEN 'L' END],
                             lambda x: x IS NOT NULL) AS tags FROM v),
vs AS (SELECT server_id, list(vn ORDER BY vn) AS names, list(free_bytes ORDER BY vn) AS frees,
              list(tags ORDER BY vn) AS tagl FROM vt GROUP BY server_id),
f AS (SELECT DISTINCT server_id, database_name, file_id, type_code, size_pages * 8192 AS sz FROM db_files
      WHERE """ + _USER_DB + """),
fo AS (SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY sz DESC, database_name, file_id) AS k FROM f),
q AS (SELECT fo.server_id, fo.k, fo.sz,
             list_transform(coalesce(vs.tagl, []::VARCHAR[][]),
                            lambda t: len(t) = 0 OR (list_contains(t, 'D') AND fo.type_code = 0)
                                      OR (list_contains(t, 'L') AND fo.type_code = 1)) AS ok,
             coalesce(vs.names, []::VARCHAR[]) AS names
      FROM fo LEFT JOIN vs ON fo.server_id = vs.server_id),
walk(server_id, k, frees, vol, free_after) AS (
  SELECT s.server_id, 0, coalesce(vs.frees, []::BIGINT[]), NULL::VARCHAR, NULL::BIGINT
  FROM (SELECT DISTINCT server_id FROM fo) s LEFT JOIN vs ON s.server_id = vs.server_id
  UNION ALL
  SELECT server_id, k,
         CASE WHEN idx IS NULL THEN frees
              ELSE list_transform(list_zip(frees, range(1, len(frees) + 1), list_resize([]::BIGINT[], len(frees), idx),
                                           list_resize([]::BIGINT[], len(frees), sz)),
                                  lambda p: CASE WHEN p[2] = p[3] THEN p[1] - p[4] ELSE p[1] END) END,
         CASE WHEN idx IS NOT NULL THEN names[idx] END,
         CASE WHEN idx IS NOT NULL THEN frees[idx] - sz END
  FROM (
    SELECT *, CASE WHEN list_max(cand) IS NOT NULL THEN list_position(cand, list_max(cand)) END AS idx
    FROM (
      SELECT w.server_id, w.k + 1 AS k, w.frees, q.sz, q.names,
             list_transform(list_zip(w.frees, q.ok, list_resize([]::BIGINT[], len(w.frees), q.sz)),
                            lambda p: CASE WHEN p[2] AND p[1] >= p[3] THEN p[1] END) AS cand
      FROM walk w JOIN q ON q.server_id = w.server_id AND q.k = w.k + 1))
)
SELECT fo.server_id, fo.database_name, fo.file_id, w.vol AS volume_name, w.free_after,
       CASE WHEN w.vol IS NULL THEN 'no volume' END AS error,
       bool_or(w.vol IS NULL) OVER (PARTITION BY fo.server_id, fo.database_name) AS job_failed
FROM fo JOIN walk w ON w.server_id = fo.server_id AND w.k = fo.k
"""
