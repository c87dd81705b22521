"""Inventory jobs: pivoted instance properties, target selection, group paths and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import inventory as I
from fleetlens.operators.metrics import discovery_json
from fleetlens.sources.tables import Tables

# The instance property catalog, in column order.
CATALOG = (
    "environment", "business_unit", "owner_team", "tier", "region", "os_family",
    "backup_policy", "dr_role", "monitored", "patch_window", "cost_center", "edition",
)

# Name of the central management server, listed as instance -1.
CENTRAL_SERVER = "SQLHUB-CMS01"

_PROPS_CTE = """
p AS (SELECT server_id, lower(trim(prop_name)) AS n, nullif(trim(prop_value), '') AS v FROM property_values),
w AS (SELECT server_id, """ + ", ".join(f"max(CASE WHEN n = '{c}' THEN v END) AS {c}" for c in CATALOG) + """
      FROM p WHERE v IS NOT NULL GROUP BY server_id),
piv AS (SELECT s.server_id, s.server_name, s.product_version, """ + ", ".join(f"w.{c}" for c in CATALOG) + """
        FROM fleet_servers s LEFT JOIN w ON s.server_id = w.server_id)
"""

_VERSION_CTE = """
ver AS (
  SELECT *, CASE WHEN regexp_full_match(trim(product_version), '[0-9]+([.][0-9]+){0,3}')
                  AND list_bool_and(list_transform(string_split(trim(product_version), '.'),
                                                   lambda x: TRY_CAST(x AS INTEGER) IS NOT NULL))
             THEN list_transform(list_resize(string_split(trim(product_version), '.'), 4, '0'),
                                 lambda x: CAST(x AS INTEGER)) END AS vp
  FROM fleet_servers)
"""

_VERSION_NUMBER = ("CAST(CAST(CAST(vp[1] AS HUGEINT) * 100000000 + vp[2] * 1000000 + vp[3] * 100 + vp[4] AS DECIMAL(38,0))"
                   " * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(18,8))")


def instances_union(spark: SparkSession, root: str) -> DataFrame:
    """Registered instances plus the central server itself as id -1."""
    return I.instances(Tables(spark, root).fleet_servers, CENTRAL_SERVER)


INSTANCES_UNION_SQL = f"""
SELECT server_id, name AS display_name, server_name AS connection_name, description FROM fleet_servers
UNION ALL SELECT -1, '{CENTRAL_SERVER}', '{CENTRAL_SERVER}', 'CMS'
"""


def instance_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per registered instance, one column per catalog property."""
    t = Tables(spark, root)
    return I.pivot_properties(t.fleet_servers, t.property_values, CATALOG)


INSTANCE_PIVOT_SQL = "WITH " + _PROPS_CTE + "SELECT server_id, " + ", ".join(CATALOG) + " FROM piv"


def instance_property_grid(spark: SparkSession, root: str) -> DataFrame:
    """One row per registered instance, catalog property and value, NULL when it has none."""
    t = Tables(spark, root)
    return I.property_grid(t.fleet_servers, t.property_values, CATALOG)


INSTANCE_PROPERTY_GRID_SQL = """
WITH p AS (SELECT DISTINCT server_id, lower(trim(prop_name)) AS n, nullif(trim(prop_value), '') AS v
           FROM property_values),
c AS (SELECT unnest([""" + ", ".join(f"'{c}'" for c in CATALOG) + """]) AS prop_name),
g AS (SELECT s.server_id, c.prop_name FROM fleet_servers s, c)
SELECT g.server_id, g.prop_name, p.v AS prop_value
FROM g LEFT JOIN p ON g.server_id = p.server_id AND g.prop_name = p.n AND p.v IS NOT NULL
"""


def instances_filter(spark: SparkSession, root: str) -> DataFrame:
    """Registered servers whose properties say environment prod and tier 1."""
    t = Tables(spark, root)
    wide = I.pivot_properties(t.fleet_servers, t.property_values, CATALOG)
    hits = I.find_instances(wide, {"environment": "prod", "tier": "1"}).select("server_id")
    return t.fleet_servers.join(hits, "server_id", "left_semi").select("server_id", "server_name")


INSTANCES_FILTER_SQL = "WITH " + _PROPS_CTE + """
SELECT server_id, server_name FROM piv WHERE lower(environment) = 'prod' AND lower(tier) = '1'
"""


def server_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each registered server's path through the group tree, with its depth."""
    t = Tables(spark, root)
    return I.hierarchy_paths(t.fleet_servers, t.server_groups).select("server_id", "path", "depth")


_PATHS_CTE = """
walk(start_id, cur_id, path, depth, top_group) AS (
  SELECT server_group_id, parent_id, name, 1, name FROM server_groups WHERE parent_id IS NOT NULL
  UNION ALL
  SELECT w.start_id, p.parent_id, p.name || '/' || w.path, w.depth + 1, p.name
  FROM walk w JOIN server_groups p ON p.server_group_id = w.cur_id WHERE p.parent_id IS NOT NULL),
gp AS (
  SELECT start_id AS gid, arg_max(path, depth) AS path, max(depth) AS depth, arg_max(top_group, depth) AS top_group
  FROM walk GROUP BY start_id
  UNION ALL SELECT server_group_id, NULL, 0, NULL FROM server_groups WHERE parent_id IS NULL),
sp AS (
  SELECT s.server_id, s.product_version, CASE WHEN gp.path IS NULL THEN s.name ELSE gp.path || '/' || s.name END AS path,
         CAST(gp.depth AS INTEGER) AS depth, gp.top_group
  FROM fleet_servers s JOIN gp ON s.server_group_id = gp.gid)
"""

SERVER_PATHS_SQL = "WITH RECURSIVE " + _PATHS_CTE + "SELECT server_id, path, depth FROM sp"


def group_server_counts(spark: SparkSession, root: str) -> DataFrame:
    """Servers per group, directly and in the group's whole subtree."""
    t = Tables(spark, root)
    return I.group_server_counts(t.fleet_servers, t.server_groups)


GROUP_SERVER_COUNTS_SQL = """
WITH RECURSIVE up(gid, anc) AS (
  SELECT server_group_id, server_group_id FROM server_groups
  UNION ALL
  SELECT u.gid, p.parent_id FROM up u JOIN server_groups p ON p.server_group_id = u.anc WHERE p.parent_id IS NOT NULL),
d AS (SELECT server_group_id AS gid, count(*) AS n FROM fleet_servers GROUP BY 1),
st AS (SELECT up.anc, sum(d.n) AS n FROM up JOIN d ON up.gid = d.gid GROUP BY 1)
SELECT g.server_group_id, CAST(coalesce(d.n, 0) AS BIGINT) AS direct_servers,
       CAST(coalesce(st.n, 0) AS BIGINT) AS subtree_servers
FROM server_groups g LEFT JOIN d ON g.server_group_id = d.gid LEFT JOIN st ON g.server_group_id = st.anc
"""


def group_version_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Servers per top-level group and major product version."""
    t = Tables(spark, root)
    paths = I.hierarchy_paths(t.fleet_servers, t.server_groups)
    v = I.with_version(paths)
    top = F.when(F.col("depth") >= 1, F.col("top_group"))
    return v.groupBy(top.alias("top_group"), F.col("__v.major").alias("major")).agg(
        F.count(F.lit(1)).alias("servers")
    )


GROUP_VERSION_MATRIX_SQL = "WITH RECURSIVE " + _PATHS_CTE + """,
ver AS (
  SELECT *, CASE WHEN regexp_full_match(trim(product_version), '[0-9]+([.][0-9]+){0,3}')
                  AND list_bool_and(list_transform(string_split(trim(product_version), '.'),
                                                   lambda x: TRY_CAST(x AS INTEGER) IS NOT NULL))
             THEN CAST(string_split(trim(product_version), '.')[1] AS INTEGER) END AS major
  FROM sp)
SELECT CASE WHEN depth >= 1 THEN top_group END AS top_group, major, count(*) AS servers FROM ver GROUP BY ALL
"""


def version_gate(spark: SparkSession, root: str) -> DataFrame:
    """Servers within versions 10.50 to 10.50.9999 inclusive, with a reason for each skip."""
    g = I.version_gate(Tables(spark, root).fleet_servers, "10.50", "10.50.9999")
    return g.select("server_id", "version_number", "selected", "skip_reason")


VERSION_GATE_SQL = "WITH " + _VERSION_CTE + """
SELECT server_id, """ + _VERSION_NUMBER + """ AS version_number,
       vp IS NOT NULL AND vp >= [10, 50, 0, 0] AND vp <= [10, 50, 9999, 0] AS selected,
       CASE WHEN vp IS NULL THEN 'unknown version' WHEN vp < [10, 50, 0, 0] THEN 'below minimum'
            WHEN vp > [10, 50, 9999, 0] THEN 'above maximum' END AS skip_reason
FROM ver
"""


def version_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The fleet's servers counted per parsed product version."""
    return I.version_inventory(Tables(spark, root).fleet_servers)


VERSION_INVENTORY_SQL = "WITH " + _VERSION_CTE + """
SELECT vp[1] AS major, vp[2] AS minor, vp[3] AS build, vp[4] AS revision,
       """ + _VERSION_NUMBER + """ AS version_number, count(*) AS servers
FROM ver GROUP BY ALL
"""


def target_selection(spark: SparkSession, root: str) -> DataFrame:
    """Production servers by inventory properties, gated to versions 10.50 through 13."""
    t = Tables(spark, root)
    wide = I.pivot_properties(t.fleet_servers, t.property_values, ["environment"])
    prod = I.find_instances(wide, {"environment": "PROD"}).select("server_id")
    servers = t.fleet_servers.join(prod, "server_id", "left_semi")
    g = I.version_gate(servers, "10.50", "13")
    return g.select("server_id", "server_name", "product_version", "selected", "skip_reason")


TARGET_SELECTION_SQL = "WITH " + _PROPS_CTE + "," + _VERSION_CTE + """
SELECT ver.server_id, ver.server_name, ver.product_version,
       vp IS NOT NULL AND vp >= [10, 50, 0, 0] AND vp <= [13, 0, 0, 0] AS selected,
       CASE WHEN vp IS NULL THEN 'unknown version' WHEN vp < [10, 50, 0, 0] THEN 'below minimum'
            WHEN vp > [13, 0, 0, 0] THEN 'above maximum' END AS skip_reason
FROM ver JOIN piv ON ver.server_id = piv.server_id WHERE lower(piv.environment) = 'prod'
"""


def property_usage(spark: SparkSession, root: str) -> DataFrame:
    """The property catalog with how many registered instances carry each property."""
    t = Tables(spark, root)
    return I.property_usage(t.fleet_servers, t.property_values, CATALOG)


PROPERTY_USAGE_SQL = "WITH " + _PROPS_CTE + """,
c AS (SELECT unnest([""" + ", ".join(f"'{c}'" for c in CATALOG) + """]) AS prop_name,
             CAST(unnest(range(0, """ + str(len(CATALOG)) + """)) AS INTEGER) AS position),
l AS (UNPIVOT piv ON """ + ", ".join(CATALOG) + """ INTO NAME prop_name VALUE v)
SELECT c.prop_name, c.position, count(l.v) AS servers, count(DISTINCT l.v) AS distinct_values
FROM c LEFT JOIN l ON c.prop_name = l.prop_name GROUP BY ALL
"""


def property_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Instance properties holding several different values, with the value the pivot keeps."""
    return I.property_conflicts(Tables(spark, root).property_values)


PROPERTY_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT server_id, lower(trim(prop_name)) AS n, nullif(trim(prop_value), '') AS v
           FROM property_values)
SELECT server_id, n AS prop_name, list_sort(list(v)) AS prop_values, max(v) AS chosen
FROM p WHERE v IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""


def inventory_discovery(spark: SparkSession, root: str) -> DataFrame:
    """One discovery document per environment listing its instances and their tier."""
    t = Tables(spark, root)
    wide = I.pivot_properties(t.fleet_servers, t.property_values, ["environment", "tier"])
    s = t.fleet_servers.select("server_id", F.trim("server_name").alias("server"))
    rows = s.join(wide, "server_id").select(F.upper("environment").alias("environment"), "server", "tier", "server_id")
    docs = discovery_json(rows, ["environment"], ["server", "tier"], order=["server", "server_id"])
    counts = rows.groupBy(F.col("environment").alias("__e")).agg(F.count(F.lit(1)).alias("servers"))
    j = docs.join(counts, docs["environment"].eqNullSafe(counts["__e"]))
    return j.select("environment", "servers", "doc")


INVENTORY_DISCOVERY_SQL = "WITH " + _PROPS_CTE + """
SELECT upper(environment) AS environment, count(*) AS servers,
       '{"data":[' || string_agg(json_object('{#SERVER}', trim(server_name), '{#TIER}', coalesce(tier, '')) :: VARCHAR, ','
                                 ORDER BY trim(server_name), server_id) || ']}' AS doc
FROM piv GROUP BY ALL
"""
