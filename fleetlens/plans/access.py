"""Access export jobs: principals, memberships, owners, resolved permissions and replay scripts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import access as A
from fleetlens.session import run_dir
from fleetlens.sources.sinks import write_per_key
from fleetlens.sources.tables import Tables


def principals_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each database's ordinary principals with the server login behind them."""
    return A.principals_snapshot(Tables(spark, root).db_principals)


_PRINCIPALS_CTE = """
dp AS (SELECT DISTINCT ON (server_id, database_name, principal_id) * FROM db_principals WHERE database_name IS NOT NULL),
lg AS (SELECT server_id, sid, min(name) AS login_name FROM db_principals
       WHERE database_name IS NULL AND sid IS NOT NULL GROUP BY ALL),
ps AS (SELECT dp.server_id, dp.database_name, dp.principal_id, dp.name AS principal_name, dp.type_desc, lg.login_name
       FROM dp LEFT JOIN lg ON dp.server_id = lg.server_id AND dp.sid = lg.sid
       WHERE NOT dp.is_fixed_role AND lower(dp.name) NOT IN ('dbo', 'guest', 'sys', 'information_schema', 'public')
         AND NOT starts_with(dp.name, '##'))
"""

PRINCIPALS_SNAPSHOT_SQL = "WITH " + _PRINCIPALS_CTE + "SELECT * FROM ps"


def orphaned_users(spark: SparkSession, root: str) -> DataFrame:
    """Database users whose security id maps to no login on their server."""
    return A.orphaned_users(Tables(spark, root).db_principals)


ORPHANED_USERS_SQL = "WITH " + _PRINCIPALS_CTE + """
SELECT server_id, database_name, principal_id, principal_name, type_desc FROM ps
WHERE type_desc IN ('SQL_USER', 'WINDOWS_USER', 'WINDOWS_GROUP') AND login_name IS NULL
"""


def role_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Role memberships resolved to names, without built-in members."""
    t = Tables(spark, root)
    return A.role_memberships(t.role_members, t.db_principals)


_MEMBERS_CTE = """
rm AS (SELECT DISTINCT r.server_id, r.database_name, pr.name AS role_name, pm.name AS member_name
       FROM role_members r
       JOIN dp pr ON pr.server_id = r.server_id AND pr.database_name = r.database_name AND pr.principal_id = r.role_principal_id
       JOIN dp pm ON pm.server_id = r.server_id AND pm.database_name = r.database_name AND pm.principal_id = r.member_principal_id
       WHERE lower(pm.name) NOT IN ('dbo', 'guest', 'sys', 'information_schema', 'public'))
"""

ROLE_MEMBERSHIPS_SQL = "WITH " + _PRINCIPALS_CTE + "," + _MEMBERS_CTE + "SELECT * FROM rm"


def database_owners(spark: SparkSession, root: str) -> DataFrame:
    """The server login behind each database's dbo user."""
    return A.database_owners(Tables(spark, root).db_principals)


_OWNERS_CTE = """
ow AS (SELECT dp.server_id, dp.database_name, min(lg.login_name) AS owner_login
       FROM dp LEFT JOIN lg ON dp.server_id = lg.server_id AND dp.sid = lg.sid WHERE dp.name = 'dbo' GROUP BY ALL)
"""

DATABASE_OWNERS_SQL = "WITH " + _PRINCIPALS_CTE + "," + _OWNERS_CTE + "SELECT * FROM ow"


def permissions_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Permission rows of ordinary principals with securable class, quoted name and column."""
    t = Tables(spark, root)
    return A.resolve_permissions(t.perm_grants, t.db_principals, t.securables)


_PERMS_CTE = """
sec AS (SELECT DISTINCT * FROM securables),
perm AS (
  SELECT g.server_id, g.database_name, p.principal_name, g.permission_name, g.state_desc, g.class_desc, g.major_id, g.minor_id,
    CASE g.class_desc WHEN 'OBJECT_OR_COLUMN' THEN 'OBJECT' WHEN 'DATABASE' THEN 'DATABASE'
      WHEN 'DATABASE_PRINCIPAL' THEN (
        SELECT CASE x.type_desc WHEN 'DATABASE_ROLE' THEN 'ROLE' WHEN 'APPLICATION_ROLE' THEN 'APPLICATION ROLE' ELSE 'USER' END
        FROM dp x WHERE x.server_id = g.server_id AND x.database_name = g.database_name AND x.principal_id = g.major_id)
      WHEN 'SYMMETRIC_KEYS' THEN 'SYMMETRIC KEY' WHEN 'SERVICE_CONTRACT' THEN 'CONTRACT'
      ELSE replace(g.class_desc, '_', ' ') END AS securable_class,
    CASE g.class_desc WHEN 'DATABASE' THEN '[' || replace(g.database_name, ']', ']]') || ']'
      WHEN 'DATABASE_PRINCIPAL' THEN (
        SELECT '[' || replace(x.name, ']', ']]') || ']' FROM dp x
        WHERE x.server_id = g.server_id AND x.database_name = g.database_name AND x.principal_id = g.major_id)
      WHEN 'OBJECT_OR_COLUMN' THEN (
        SELECT CASE WHEN count(*) = 1 THEN max('[' || replace(s.schema_name, ']', ']]') || '].[' || replace(s.name, ']', ']]') || ']') END
        FROM sec s WHERE s.server_id = g.server_id AND s.database_name = g.database_name AND s.class_desc = 'OBJECT'
          AND s.major_id = g.major_id)
      ELSE (
        SELECT CASE WHEN count(*) = 1 THEN max('[' || replace(s.name, ']', ']]') || ']') END
        FROM sec s WHERE s.server_id = g.server_id AND s.database_name = g.database_name AND s.major_id = g.major_id
          AND s.class_desc = CASE g.class_desc WHEN 'SYMMETRIC_KEYS' THEN 'SYMMETRIC_KEY' ELSE g.class_desc END)
      END AS securable_name,
    CASE WHEN g.class_desc = 'OBJECT_OR_COLUMN' AND g.minor_id > 0 THEN (
        SELECT CASE WHEN count(*) = 1 THEN max(s.name) END FROM sec s
        WHERE s.server_id = g.server_id AND s.database_name = g.database_name AND s.class_desc = 'COLUMN'
          AND s.major_id = g.major_id AND s.minor_id = g.minor_id) END AS column_name
  FROM (SELECT DISTINCT * FROM perm_grants) g
  JOIN ps p ON p.server_id = g.server_id AND p.database_name = g.database_name AND p.principal_id = g.grantee_principal_id)
"""

PERMISSIONS_RESOLVE_SQL = "WITH " + _PRINCIPALS_CTE + "," + _PERMS_CTE + "SELECT * FROM perm"


def access_statements(spark: SparkSession, root: str) -> DataFrame:
    """Replay statements for every database, numbered in script order."""
    t = Tables(spark, root)
    return A.access_script(
        A.principals_snapshot(t.db_principals),
        A.role_memberships(t.role_members, t.db_principals),
        A.resolve_permissions(t.perm_grants, t.db_principals, t.securables),
        A.database_owners(t.db_principals),
    )


def write_scripts(statements: DataFrame, path: str) -> None:
    """One script file per database, statements in order, under ``path/server_id=../database_name=..``."""
    ordered = (statements.where(F.col("statement").isNotNull())
               .repartition("server_id", "database_name")
               .sortWithinPartitions("server_id", "database_name", "stmt_no")
               .select("server_id", "database_name", "statement"))
    write_per_key(ordered, path, ["server_id", "database_name"], "text")


def access_script(spark: SparkSession, root: str) -> DataFrame:
    """Replay scripts of every database's access, written one file per database; returns the statements."""
    statements = access_statements(spark, root).persist()
    write_scripts(statements, os.path.join(run_dir(spark, "access_script"), "scripts"))
    return statements


_Q = "replace(replace({x}, ']', ']]'), chr(39), chr(39) || chr(39))"
_N = _Q.format(x="principal_name")
_L = _Q.format(x="login_name")

ACCESS_SCRIPT_SQL = "WITH " + _PRINCIPALS_CTE + "," + _MEMBERS_CTE + "," + _OWNERS_CTE + "," + _PERMS_CTE + """,
st AS (
  SELECT server_id, database_name, 1 AS k, principal_name AS o0, NULL AS o1, NULL AS o2, NULL AS o3, NULL AS o4, NULL AS o5,
         'principal' AS kind,
         CASE WHEN type_desc = 'DATABASE_ROLE'
              THEN 'IF USER_ID(' || chr(39) || """ + _N + """ || chr(39) || ') IS NULL EXEC(' || chr(39) || 'CREATE ROLE [' || """ + _N + """ || ']' || chr(39) || ')'
              WHEN login_name IS NOT NULL
              THEN 'IF USER_ID(' || chr(39) || """ + _N + """ || chr(39) || ') IS NULL EXEC(' || chr(39) || 'CREATE USER [' || """ + _N + """
                   || '] FROM LOGIN [' || """ + _L + """ || ']' || chr(39) || ') ELSE EXEC(' || chr(39) || 'ALTER USER [' || """ + _N + """
                   || '] WITH LOGIN = [' || """ + _L + """ || ']' || chr(39) || ')'
              ELSE 'IF USER_ID(' || chr(39) || """ + _N + """ || chr(39) || ') IS NULL EXEC(' || chr(39) || 'CREATE USER [' || """ + _N + """
                   || '] WITHOUT LOGIN' || chr(39) || ')' END AS statement,
         NULL AS error
  FROM ps
  UNION ALL
  SELECT server_id, database_name, 2, role_name, member_name, NULL, NULL, NULL, NULL, 'membership',
         'EXEC sp_addrolemember ' || chr(39) || replace(role_name, chr(39), chr(39) || chr(39)) || chr(39) || ','
         || chr(39) || replace(member_name, chr(39), chr(39) || chr(39)) || chr(39) || ';', NULL
  FROM rm
  UNION ALL
  SELECT server_id, database_name, 3, principal_name, securable_class, securable_name, column_name, permission_name, state_desc,
         'permission',
         CASE WHEN securable_class IS NOT NULL AND securable_name IS NOT NULL THEN
           CASE WHEN state_desc = 'GRANT_WITH_GRANT_OPTION' THEN 'GRANT' ELSE state_desc END || ' ' || permission_name
           || CASE WHEN securable_class = 'DATABASE' THEN ' '
                   ELSE ' ON ' || securable_class || '::' || securable_name
                        || coalesce('([' || replace(column_name, ']', ']]') || '])', '') || ' ' END
           || 'TO [' || replace(principal_name, ']', ']]') || ']'
           || CASE WHEN state_desc = 'GRANT_WITH_GRANT_OPTION' THEN ' WITH GRANT OPTION' ELSE '' END END,
         CASE WHEN securable_class IS NULL THEN 'invalid securable class'
              WHEN securable_name IS NULL THEN 'invalid securable name' END
  FROM perm
  UNION ALL
  SELECT server_id, database_name, 4, owner_login, NULL, NULL, NULL, NULL, NULL, 'owner',
         'ALTER AUTHORIZATION ON DATABASE::[' || replace(database_name, ']', ']]') || '] TO [' || replace(owner_login, ']', ']]') || ']',
         NULL
  FROM ow WHERE owner_login IS NOT NULL)
SELECT server_id, database_name,
       CAST(row_number() OVER (PARTITION BY server_id, database_name
                               ORDER BY k, o0 NULLS FIRST, o1 NULLS FIRST, o2 NULLS FIRST, o3 NULLS FIRST, o4 NULLS FIRST,
                                        o5 NULLS FIRST, statement NULLS FIRST) AS INTEGER) AS stmt_no,
       kind, statement, error
FROM st
"""


def unused_logins(spark: SparkSession, root: str) -> DataFrame:
    """Server logins that no database user on the same server maps to, by security id.

    Built-in and fixed server roles and ``##`` names are left out. An anti join of logins
    against the sids of database principals per server.
    """
    p = Tables(spark, root).db_principals
    logins = p.where(F.col("database_name").isNull() & ~F.col("is_fixed_role") & ~F.col("name").startswith("##")
                     & F.col("type_desc").isin("SQL_LOGIN", "WINDOWS_LOGIN", "WINDOWS_GROUP"))
    users = p.where(F.col("database_name").isNotNull() & F.col("sid").isNotNull()).select("server_id", "sid").distinct()
    return logins.join(users, ["server_id", "sid"], "left_anti").select(
        "server_id", "principal_id", F.col("name").alias("login_name"), "type_desc").distinct()


UNUSED_LOGINS_SQL = """
SELECT DISTINCT l.server_id, l.principal_id, l.name AS login_name, l.type_desc FROM db_principals l
WHERE l.database_name IS NULL AND NOT l.is_fixed_role AND NOT starts_with(l.name, '##')
  AND l.type_desc IN ('SQL_LOGIN', 'WINDOWS_LOGIN', 'WINDOWS_GROUP')
  AND NOT EXISTS (SELECT 1 FROM db_principals u WHERE u.database_name IS NOT NULL AND u.server_id = l.server_id
                  AND u.sid = l.sid)
"""


def unresolved_permissions(spark: SparkSession, root: str) -> DataFrame:
    """Permission rows whose securable or column cannot be resolved, which a replay would get wrong.

    These are grants on objects or columns that no longer exist or whose id names several.
    """
    t = Tables(spark, root)
    perms = A.resolve_permissions(t.perm_grants, t.db_principals, t.securables)
    return perms.where(F.col("securable_class").isNull() | F.col("securable_name").isNull() | A.lost_column())


UNRESOLVED_PERMISSIONS_SQL = "WITH " + _PRINCIPALS_CTE + "," + _PERMS_CTE + """
SELECT * FROM perm WHERE securable_class IS NULL OR securable_name IS NULL
  OR (class_desc = 'OBJECT_OR_COLUMN' AND minor_id > 0 AND column_name IS NULL)
"""


def effective_permissions(spark: SparkSession, root: str) -> DataFrame:
    """Every database user's permissions, granted or denied directly or through nested roles."""
    t = Tables(spark, root)
    return A.effective_permissions(t.db_principals, t.role_members, t.perm_grants)


EFFECTIVE_PERMISSIONS_SQL = "WITH RECURSIVE " + _PRINCIPALS_CTE + """,
u AS (SELECT server_id, database_name, principal_id FROM ps WHERE NOT suffix(type_desc, '_ROLE')),
h(server_id, database_name, principal_id, held_id) AS (
  SELECT u.server_id, u.database_name, u.principal_id, m.role_principal_id FROM u JOIN role_members m
    ON m.server_id = u.server_id AND m.database_name = u.database_name AND m.member_principal_id = u.principal_id
  UNION
  SELECT h.server_id, h.database_name, h.principal_id, m.role_principal_id FROM h JOIN role_members m
    ON m.server_id = h.server_id AND m.database_name = h.database_name AND m.member_principal_id = h.held_id),
a AS (SELECT * FROM h UNION SELECT *, principal_id FROM u UNION SELECT *, 0 FROM u),
r AS (SELECT a.*, g.class_desc, g.major_id, g.minor_id, g.permission_name, g.state_desc = 'DENY' AS denied,
             g.grantee_principal_id = a.principal_id AS own
      FROM a JOIN perm_grants g ON g.server_id = a.server_id AND g.database_name = a.database_name
        AND g.grantee_principal_id = a.held_id)
SELECT server_id, database_name, principal_id, class_desc, major_id, minor_id, permission_name,
       CASE WHEN bool_or(denied) THEN 'DENY' ELSE 'GRANT' END AS state,
       CASE WHEN bool_or(denied) THEN bool_or(denied AND own) ELSE bool_or(own) END AS is_direct
FROM r GROUP BY ALL
"""


def permission_replay_check(spark: SparkSession, root: str) -> DataFrame:
    """Permissions of each copy's destination, and whether the source database has what they refer to."""
    t = Tables(spark, root)
    replaced = t.copy_jobs.select(F.col("dest_server_id").alias("server_id"), F.col("dest_database").alias("database_name"))
    grants = t.perm_grants.join(replaced, A.DB_KEY, "left_semi")
    return A.replay_check(t.copy_jobs, A.resolve_permissions(grants, t.db_principals, t.securables), t.securables)


PERMISSION_REPLAY_CHECK_SQL = "WITH " + _PRINCIPALS_CTE + "," + _PERMS_CTE + """,
n AS (SELECT server_id, database_name, major_id, CASE class_desc WHEN 'OBJECT' THEN 'OBJECT_OR_COLUMN' WHEN 'SYMMETRIC_KEY'
             THEN 'SYMMETRIC_KEYS' ELSE class_desc END AS class_desc,
             lower(CASE WHEN class_desc = 'OBJECT' THEN '[' || replace(schema_name, ']', ']]') || '].' ELSE '' END
                   || '[' || replace(name, ']', ']]') || ']') AS ln FROM securables WHERE class_desc <> 'COLUMN')
SELECT DISTINCT j.job_id, p.principal_name, p.permission_name, p.state_desc, p.class_desc, p.major_id, p.minor_id,
  CASE WHEN securable_class IS NULL OR securable_name IS NULL
            OR (class_desc = 'OBJECT_OR_COLUMN' AND minor_id > 0 AND column_name IS NULL) THEN 'unresolved'
       WHEN class_desc IN ('DATABASE', 'DATABASE_PRINCIPAL') THEN 'ok'
       WHEN NOT EXISTS (SELECT 1 FROM n WHERE n.server_id = j.source_server_id AND n.database_name = j.source_database
                        AND n.class_desc = p.class_desc AND n.ln = lower(p.securable_name)) THEN 'missing'
       WHEN column_name IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM n JOIN securables c ON c.server_id = n.server_id AND c.database_name = n.database_name
              AND c.major_id = n.major_id AND c.class_desc = 'COLUMN'
            WHERE n.server_id = j.source_server_id AND n.database_name = j.source_database AND n.class_desc = 'OBJECT_OR_COLUMN'
              AND n.ln = lower(p.securable_name) AND lower(c.name) = lower(p.column_name)) THEN 'missing column'
       ELSE 'ok' END AS outcome
FROM copy_jobs j JOIN perm p ON p.server_id = j.dest_server_id AND p.database_name = j.dest_database
"""


def copy_user_logins(spark: SparkSession, root: str) -> DataFrame:
    """Users of each copy's source database with the login that can serve them on the destination server."""
    t = Tables(spark, root)
    return A.copied_user_logins(t.copy_jobs, t.db_principals)


COPY_USER_LOGINS_SQL = "WITH " + _PRINCIPALS_CTE + """,
server_logins AS (SELECT server_id, name, sid FROM db_principals WHERE database_name IS NULL),
u AS (SELECT ps.*, dp.sid FROM ps JOIN dp USING (server_id, database_name, principal_id)
      WHERE ps.type_desc IN ('SQL_USER', 'WINDOWS_USER', 'WINDOWS_GROUP')),
x AS (SELECT j.job_id, u.principal_id, u.principal_name, u.login_name AS own,
        (SELECT min(k.login_name) FROM ps k WHERE k.server_id = j.dest_server_id AND k.database_name = j.dest_database
           AND lower(k.principal_name) = lower(u.principal_name)) AS kept,
        (SELECT min(name) FROM server_logins l WHERE l.server_id = j.dest_server_id AND l.sid = u.sid) AS by_sid,
        (SELECT min(name) FROM server_logins l WHERE l.server_id = j.dest_server_id AND lower(l.name) = lower(u.login_name)) AS by_name
      FROM copy_jobs j JOIN u ON u.server_id = j.source_server_id AND u.database_name = j.source_database)
SELECT job_id, principal_id, principal_name,
       CASE WHEN kept IS NOT NULL THEN 'kept' WHEN by_sid IS NOT NULL THEN 'same sid' WHEN by_name IS NOT NULL THEN 'same name'
            WHEN own IS NOT NULL THEN 'missing' ELSE 'orphaned' END AS outcome,
       coalesce(kept, by_sid, by_name, own) AS login_name
FROM x
"""
