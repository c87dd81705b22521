"""Snapshot loads: raw collector files into curated tables, with de-duplication, checks and reports."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import normalized_server_name
from fleetlens.operators.inventory import merge_properties
from fleetlens.session import run_dir
from fleetlens.sources import curated
from fleetlens.sources.literals import rows_frame
from fleetlens.sources.tables import read_table

REPORT_SCHEMA = "table_name string, rows_read bigint, rows_duplicate bigint, rows_quarantined bigint, rows_written bigint"


def curate_servers(servers: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registered servers normalized for the inventory, and the rows that fail validation."""
    name = normalized_server_name(F.col("server_name"))
    slash = F.instr(name, "\\")
    host = F.upper(F.when(slash > 0, F.substring_index(name, "\\", 1)).otherwise(name))
    inst = F.when(slash > 0, F.upper(F.expr("substr(server_name_n, instr(server_name_n, '\\\\') + 1)")))
    pv = F.trim("product_version")
    known = groups.select(F.col("server_group_id").alias("__g")).distinct()
    s = servers.withColumn("server_name_n", name)
    s = s.join(known, s["server_group_id"] == known["__g"], "left")
    curated_rows = s.where(F.col("server_id").isNotNull()).select(
        "server_id",
        F.nullif(F.trim("name"), F.lit("")).alias("name"),
        F.nullif(F.trim("description"), F.lit("")).alias("description"),
        F.col("server_name_n").alias("server_name"),
        host.alias("host"), inst.alias("instance"),
        F.when((pv == "") | (F.lower(pv) == "unknown"), F.lit(None)).otherwise(pv).alias("product_version"),
        "server_group_id",
        F.col("__g").isNotNull().alias("group_known"),
    ).dropDuplicates(["server_id"])
    bad = servers.where(F.col("server_id").isNull()).withColumn("reason", F.lit("NULL server_id"))
    return curated_rows, bad


def load_inventory(spark: SparkSession, servers: DataFrame, groups: DataFrame, table: str) -> DataFrame:
    """Merge a server snapshot into the inventory table by server_id; quarantined rows go beside it."""
    rows, bad = curate_servers(servers, groups)
    curated.write_version(bad, table + "_quarantine")
    return curated.merge_by_key(spark, table, rows, ["server_id"])


def inventory_load(spark: SparkSession, root: str) -> DataFrame:
    """The registered-server snapshot loaded into a new curated inventory table."""
    table = os.path.join(run_dir(spark, "inventory_load"), "inventory")
    return load_inventory(spark, read_table(spark, root, "fleet_servers"), read_table(spark, root, "server_groups"), table)


INVENTORY_LOAD_SQL = """
WITH s AS (SELECT *, regexp_replace(trim(server_name), ',\\s*\\d*\\s*$', '') AS sn FROM fleet_servers WHERE server_id IS NOT NULL)
SELECT server_id, nullif(trim(name), '') AS name, nullif(trim(description), '') AS description, sn AS server_name,
       upper(CASE WHEN contains(sn, chr(92)) THEN split_part(sn, chr(92), 1) ELSE sn END) AS host,
       CASE WHEN contains(sn, chr(92)) THEN upper(substr(sn, strpos(sn, chr(92)) + 1)) END AS instance,
       CASE WHEN trim(product_version) = '' OR lower(trim(product_version)) = 'unknown' THEN NULL
            ELSE trim(product_version) END AS product_version,
       server_group_id, server_group_id IN (SELECT server_group_id FROM server_groups) AS group_known
FROM s
"""


def merge_property_table(spark: SparkSession, values: DataFrame, table: str) -> DataFrame:
    """Merge property rows into the current property table by (server_id, prop_name)."""
    return curated.merge_by_key(spark, table, merge_properties(values.distinct()), ["server_id", "prop_name"])


def property_values_merge(spark: SparkSession, root: str) -> DataFrame:
    """Instance property rows merged into a new current-property table."""
    table = os.path.join(run_dir(spark, "property_values_merge"), "properties")
    return merge_property_table(spark, read_table(spark, root, "property_values"), table)


PROPERTY_VALUES_MERGE_SQL = """
SELECT server_id, lower(trim(prop_name)) AS prop_name, max(nullif(trim(prop_value), '')) AS prop_value
FROM property_values GROUP BY ALL
"""


def _load_one(name: str, raw: DataFrame, invalid: Column | None, reason: str, out: str,
              partition_by: list[str] | None) -> DataFrame:
    """De-duplicate one raw table, quarantine invalid rows with a reason, write both; report counts."""
    cols = raw.columns
    grouped = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    flagged = grouped.withColumn("__bad", F.coalesce(invalid, F.lit(False)) if invalid is not None else F.lit(False)).persist()
    curated.write_version(flagged.where(~F.col("__bad")).select(*cols), os.path.join(out, name), partition_by)
    curated.write_version(flagged.where("__bad").select(*cols, F.lit(reason).alias("reason")),
                          os.path.join(out, name + "_quarantine"))
    report = flagged.agg(
        F.sum("__n").alias("rows_read"), F.sum(F.col("__n") - 1).alias("rows_duplicate"),
        F.count_if("__bad").alias("rows_quarantined"),
    ).select(
        F.lit(name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_read", "rows_duplicate", "rows_quarantined")],
    ).withColumn("rows_written", F.col("rows_read") - F.col("rows_duplicate") - F.col("rows_quarantined"))
    rows = report.collect()
    flagged.unpersist()
    return rows_frame(raw.sparkSession, [tuple(r) for r in rows], REPORT_SCHEMA)


def capacity_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """File, volume and backup snapshots de-duplicated, checked and written as curated tables."""
    out = run_dir(spark, "capacity_snapshot_load")
    checks = {
        "db_files": ((F.col("size_pages") < 0) | (F.col("used_pages") > F.col("size_pages")), "size out of range"),
        "volumes": ((F.col("free_bytes") > F.col("total_bytes")) | (F.col("free_bytes") < 0), "free space out of range"),
        "backup_files": (F.col("last_write_time").isNull(), "no write time"),
    }
    reports = [
        _load_one(name, read_table(spark, root, name), cond, reason, out, ["server_id"])
        for name, (cond, reason) in checks.items()
    ]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def _report_sql(name: str, invalid: str) -> str:
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS rows_duplicate, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) WHERE {invalid}) AS rows_quarantined, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) WHERE NOT coalesce({invalid}, false)) AS rows_written")


CAPACITY_SNAPSHOT_LOAD_SQL = " UNION ALL ".join([
    _report_sql("db_files", "(size_pages < 0 OR used_pages > size_pages)"),
    _report_sql("volumes", "(free_bytes > total_bytes OR free_bytes < 0)"),
    _report_sql("backup_files", "(last_write_time IS NULL)"),
])


def access_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Principal, membership, securable and grant snapshots loaded with referential checks."""
    out = run_dir(spark, "access_snapshot_load")
    principals = read_table(spark, root, "db_principals")
    keys = principals.where(F.col("database_name").isNotNull()).select(
        F.col("server_id").alias("__s"), F.col("database_name").alias("__d"), F.col("principal_id").alias("__p")
    ).distinct()

    def dangling(df: DataFrame, col: str) -> DataFrame:
        cond = (df["server_id"] == keys["__s"]) & (df["database_name"] == keys["__d"]) & (df[col] == keys["__p"])
        return df.join(keys, cond, "left").withColumn(f"__ok_{col}", F.col("__p").isNotNull()).drop("__s", "__d", "__p")

    members = read_table(spark, root, "role_members")
    m = dangling(dangling(members, "role_principal_id"), "member_principal_id")
    grants = read_table(spark, root, "perm_grants")
    g = dangling(grants, "grantee_principal_id")
    reports = [
        _load_one("db_principals", principals, None, "", out, None),
        _load_one_checked("role_members", m, members.columns,
                          ~(F.col("__ok_role_principal_id") & F.col("__ok_member_principal_id")), "dangling principal", out),
        _load_one("securables", read_table(spark, root, "securables"), None, "", out, None),
        _load_one_checked("perm_grants", g, grants.columns, ~F.col("__ok_grantee_principal_id"), "dangling grantee", out),
    ]
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def _load_one_checked(name: str, checked: DataFrame, cols: list[str], invalid: Column, reason: str, out: str) -> DataFrame:
    flags = [c for c in checked.columns if c.startswith("__ok_")]
    grouped = checked.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"), *[F.min(c).alias(c) for c in flags])
    flagged = grouped.withColumn("__bad", F.coalesce(invalid, F.lit(True))).persist()
    curated.write_version(flagged.where(~F.col("__bad")).select(*cols), os.path.join(out, name))
    curated.write_version(flagged.where("__bad").select(*cols, F.lit(reason).alias("reason")), os.path.join(out, name + "_quarantine"))
    rows = flagged.agg(
        F.sum("__n").alias("rows_read"), F.sum(F.col("__n") - 1).alias("rows_duplicate"), F.count_if("__bad").alias("rows_quarantined"),
    ).collect()[0]
    flagged.unpersist()
    read, dup, q = (int(rows[0] or 0), int(rows[1] or 0), int(rows[2] or 0))
    return rows_frame(checked.sparkSession, [(name, read, dup, q, read - dup - q)], REPORT_SCHEMA)


ACCESS_SNAPSHOT_LOAD_SQL = """
WITH p AS (SELECT DISTINCT server_id, database_name, principal_id FROM db_principals WHERE database_name IS NOT NULL),
rm AS (SELECT DISTINCT * FROM role_members), pg AS (SELECT DISTINCT * FROM perm_grants)
SELECT 'db_principals' AS table_name, (SELECT count(*) FROM db_principals) AS rows_read,
       (SELECT count(*) FROM db_principals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM db_principals)) AS rows_duplicate,
       0 AS rows_quarantined, (SELECT count(*) FROM (SELECT DISTINCT * FROM db_principals)) AS rows_written
UNION ALL
SELECT 'securables', (SELECT count(*) FROM securables),
       (SELECT count(*) FROM securables) - (SELECT count(*) FROM (SELECT DISTINCT * FROM securables)), 0,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM securables))
UNION ALL
SELECT 'role_members', (SELECT count(*) FROM role_members), (SELECT count(*) FROM role_members) - (SELECT count(*) FROM rm),
       (SELECT count(*) FROM rm WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.server_id = rm.server_id AND p.database_name = rm.database_name
                                                   AND p.principal_id = rm.role_principal_id)
                               OR NOT EXISTS (SELECT 1 FROM p WHERE p.server_id = rm.server_id AND p.database_name = rm.database_name
                                                   AND p.principal_id = rm.member_principal_id)),
       (SELECT count(*) FROM rm WHERE EXISTS (SELECT 1 FROM p WHERE p.server_id = rm.server_id AND p.database_name = rm.database_name
                                               AND p.principal_id = rm.role_principal_id)
                           AND EXISTS (SELECT 1 FROM p WHERE p.server_id = rm.server_id AND p.database_name = rm.database_name
                                               AND p.principal_id = rm.member_principal_id))
UNION ALL
SELECT 'perm_grants', (SELECT count(*) FROM perm_grants), (SELECT count(*) FROM perm_grants) - (SELECT count(*) FROM pg),
       (SELECT count(*) FROM pg WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.server_id = pg.server_id AND p.database_name = pg.database_name
                                                   AND p.principal_id = pg.grantee_principal_id)),
       (SELECT count(*) FROM pg WHERE EXISTS (SELECT 1 FROM p WHERE p.server_id = pg.server_id AND p.database_name = pg.database_name
                                               AND p.principal_id = pg.grantee_principal_id))
"""

