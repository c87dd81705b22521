"""Database access snapshots: principals and their logins, memberships, grants and replay scripts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import bracket, quote_text
from fleetlens.session import shared_dir

# Built-in database principals that are never scripted.
BUILTIN_NAMES = ("dbo", "guest", "sys", "INFORMATION_SCHEMA", "public")

# Id of the role every database user belongs to.
PUBLIC_ID = 0

DB_KEY = ["server_id", "database_name"]


def database_principals(principals: DataFrame) -> DataFrame:
    """Principals of databases (not server logins), one row per (server, database, id)."""
    return principals.where(F.col("database_name").isNotNull()).dropDuplicates(["server_id", "database_name", "principal_id"])


def login_names(principals: DataFrame) -> DataFrame:
    """Server logins by security id: the smallest login name per (server, sid)."""
    return principals.where(F.col("database_name").isNull() & F.col("sid").isNotNull()).groupBy(
        F.col("server_id").alias("__ls"), F.col("sid").alias("__sid")
    ).agg(F.min("name").alias("login_name"))


def _ordinary(name: Column, fixed: Column) -> Column:
    return ~fixed & ~F.lower(name).isin(*[n.lower() for n in BUILTIN_NAMES]) & ~name.startswith("##")


def with_logins(dbp: DataFrame, principals: DataFrame) -> DataFrame:
    logins = login_names(principals)
    cond = (dbp["server_id"] == logins["__ls"]) & (dbp["sid"] == logins["__sid"])
    return dbp.join(logins, cond, "left").drop("__ls", "__sid")


def principals_snapshot(principals: DataFrame) -> DataFrame:
    """Ordinary database principals with the server login behind each (NULL marks an orphan)."""
    dbp = database_principals(principals).where(_ordinary(F.col("name"), F.col("is_fixed_role")))
    return with_logins(dbp, principals).select(
        *DB_KEY, "principal_id", F.col("name").alias("principal_name"), "type_desc", "login_name"
    )


def orphaned_users(principals: DataFrame) -> DataFrame:
    """Database users whose security id maps to no login on their server."""
    snap = principals_snapshot(principals)
    return snap.where(
        F.col("type_desc").isin("SQL_USER", "WINDOWS_USER", "WINDOWS_GROUP") & F.col("login_name").isNull()
    ).drop("login_name")


def role_memberships(members: DataFrame, principals: DataFrame) -> DataFrame:
    """Memberships resolved to role and member names, without built-in members."""
    p = database_principals(principals).select(*DB_KEY, "principal_id", "name")
    roles = p.select(*[F.col(c).alias(f"r_{c}") for c in p.columns])
    mems = p.select(*[F.col(c).alias(f"m_{c}") for c in p.columns])
    m = members.distinct()
    j = m.join(roles, (m["server_id"] == roles["r_server_id"]) & (m["database_name"] == roles["r_database_name"])
               & (m["role_principal_id"] == roles["r_principal_id"]))
    j = j.join(mems, (j["server_id"] == mems["m_server_id"]) & (j["database_name"] == mems["m_database_name"])
               & (j["member_principal_id"] == mems["m_principal_id"]))
    j = j.where(~F.lower("m_name").isin(*[n.lower() for n in BUILTIN_NAMES]))
    return j.select(*DB_KEY, F.col("r_name").alias("role_name"), F.col("m_name").alias("member_name")).distinct()


def database_owners(principals: DataFrame) -> DataFrame:
    """The login behind each database's ``dbo`` user, NULL when its sid maps to no login."""
    dbo = database_principals(principals).where(F.col("name") == "dbo")
    return with_logins(dbo, principals).groupBy(*DB_KEY).agg(F.min("login_name").alias("owner_login"))


def _principal_class(type_desc: Column) -> Column:
    return F.when(type_desc == "DATABASE_ROLE", "ROLE").when(type_desc == "APPLICATION_ROLE", "APPLICATION ROLE").otherwise("USER")


# Securable class names used in statements, for grant classes whose spelling differs from the
# plain rule (underscores as spaces).
CLASS_SPELLING = {"SYMMETRIC_KEYS": "SYMMETRIC KEY", "SERVICE_CONTRACT": "CONTRACT"}
# Grant classes whose securable rows carry a different class name.
LOOKUP_CLASS = {"SYMMETRIC_KEY": "SYMMETRIC_KEYS"}


def _named_securables(securables: DataFrame) -> DataFrame:
    """Securables with the class their grants carry and the name that statements use."""
    cd = F.col("class_desc")
    lk = F.when(cd == "OBJECT", "OBJECT_OR_COLUMN")
    for sec_class, grant_class in LOOKUP_CLASS.items():
        lk = lk.when(cd == sec_class, grant_class)
    name = F.when(cd == "OBJECT", F.concat(bracket(F.col("schema_name")), F.lit("."), bracket(F.col("name")))).when(
        cd == "COLUMN", F.col("name")).otherwise(bracket(F.col("name")))
    return securables.select(*DB_KEY, lk.otherwise(cd).alias("lk_class"), "major_id",
                             F.when(cd == "COLUMN", F.col("minor_id")).otherwise(F.lit(0)).alias("lk_minor"),
                             F.lit(None).cast("string").alias("sec_class"), name.alias("sec_name"))


def securable_names(securables: DataFrame, principals: DataFrame) -> DataFrame:
    """One lookup table of securable names keyed like grants: (class, major, minor).

    Objects are named ``[schema].[name]``, columns keep their plain name, principals carry their
    statement class. A key with several rows resolves to NULL.
    """
    sec = _named_securables(securables.distinct())
    p = database_principals(principals).select(
        *DB_KEY, F.lit("DATABASE_PRINCIPAL").alias("lk_class"), F.col("principal_id").cast("bigint").alias("major_id"),
        F.lit(0).alias("lk_minor"), _principal_class(F.col("type_desc")).alias("sec_class"), bracket(F.col("name")).alias("sec_name"),
    )
    both = sec.unionByName(p)
    g = both.groupBy(*DB_KEY, "lk_class", "major_id", "lk_minor").agg(
        F.count(F.lit(1)).alias("__n"), F.first("sec_class").alias("sec_class"), F.first("sec_name").alias("sec_name")
    )
    return g.select(
        *DB_KEY, "lk_class", "major_id", "lk_minor",
        F.when(F.col("__n") == 1, F.col("sec_class")).alias("sec_class"),
        F.when(F.col("__n") == 1, F.col("sec_name")).alias("sec_name"),
    )


def resolve_permissions(grants: DataFrame, principals: DataFrame, securables: DataFrame) -> DataFrame:
    """Grants of ordinary principals resolved to a securable class, quoted name and column."""
    dbp = database_principals(principals).where(_ordinary(F.col("name"), F.col("is_fixed_role"))).select(
        F.col("server_id").alias("__ps"), F.col("database_name").alias("__pd"), F.col("principal_id").alias("__pid"),
        F.col("name").alias("principal_name"),
    )
    g = grants.distinct()
    g = g.join(dbp, (g["server_id"] == dbp["__ps"]) & (g["database_name"] == dbp["__pd"])
               & (g["grantee_principal_id"] == dbp["__pid"]))
    names = securable_names(securables, principals)
    main = names.select(*[F.col(c).alias(f"a_{c}") for c in names.columns])
    col = names.where(F.col("lk_class") == "COLUMN").select(*[F.col(c).alias(f"c_{c}") for c in names.columns])
    j = g.join(main, (g["server_id"] == main["a_server_id"]) & (g["database_name"] == main["a_database_name"])
               & (g["class_desc"] == main["a_lk_class"]) & (g["major_id"] == main["a_major_id"]) & (main["a_lk_minor"] == 0), "left")
    j = j.join(col, (j["class_desc"] == "OBJECT_OR_COLUMN") & (j["minor_id"] > 0) & (j["server_id"] == col["c_server_id"])
               & (j["database_name"] == col["c_database_name"]) & (j["major_id"] == col["c_major_id"])
               & (j["minor_id"] == col["c_lk_minor"]), "left")
    cd = F.col("class_desc")
    plain = F.replace(cd, F.lit("_"), F.lit(" "))
    for grant_class, spelled in CLASS_SPELLING.items():
        plain = F.when(cd == grant_class, F.lit(spelled)).otherwise(plain)
    sec_class = (F.when(cd == "OBJECT_OR_COLUMN", "OBJECT").when(cd == "DATABASE", "DATABASE")
                 .when(cd == "DATABASE_PRINCIPAL", F.col("a_sec_class")).otherwise(plain))
    sec_name = F.when(cd == "DATABASE", bracket(F.col("database_name"))).otherwise(F.col("a_sec_name"))
    return j.select(
        *DB_KEY, "principal_name", "permission_name", "state_desc", "class_desc", "major_id", "minor_id",
        sec_class.alias("securable_class"), sec_name.alias("securable_name"), F.col("c_sec_name").alias("column_name"),
    )


def lost_column() -> Column:
    """Whether a resolved grant is on a column whose name is not known; without it the grant would cover the whole object."""
    return (F.col("class_desc") == "OBJECT_OR_COLUMN") & (F.col("minor_id") > 0) & F.col("column_name").isNull()


def _ident(col: Column) -> Column:
    """A name inside brackets: ``]`` doubled."""
    return F.replace(col, F.lit("]"), F.lit("]]"))


def access_script(snapshot: DataFrame, memberships: DataFrame, permissions: DataFrame, owners: DataFrame) -> DataFrame:
    """Replay statements per database: principals, memberships, permissions, then the owner.

    Names inside brackets have ``]`` doubled and text inside quotes has ``'`` doubled. A
    permission without class or name yields a NULL statement and the reason.
    """
    n = _ident(F.col("principal_name"))
    login = _ident(F.col("login_name"))
    q = quote_text
    create_role = F.concat(F.lit("IF USER_ID('"), q(n), F.lit("') IS NULL EXEC('CREATE ROLE ["), q(n), F.lit("]')"))
    with_login = F.concat(
        F.lit("IF USER_ID('"), q(n), F.lit("') IS NULL EXEC('CREATE USER ["), q(n), F.lit("] FROM LOGIN ["), q(login),
        F.lit("]') ELSE EXEC('ALTER USER ["), q(n), F.lit("] WITH LOGIN = ["), q(login), F.lit("]')"),
    )
    no_login = F.concat(F.lit("IF USER_ID('"), q(n), F.lit("') IS NULL EXEC('CREATE USER ["), q(n), F.lit("] WITHOUT LOGIN')"))
    p_stmt = F.when(F.col("type_desc") == "DATABASE_ROLE", create_role).when(F.col("login_name").isNotNull(), with_login).otherwise(no_login)
    p = snapshot.select(*DB_KEY, F.lit(1).alias("__k"), *_order(F.col("principal_name")),
                        F.lit("principal").alias("kind"), p_stmt.alias("statement"), F.lit(None).cast("string").alias("error"))

    m_stmt = F.concat(F.lit("EXEC sp_addrolemember '"), q(F.col("role_name")), F.lit("','"), q(F.col("member_name")), F.lit("';"))
    m = memberships.select(*DB_KEY, F.lit(2).alias("__k"), *_order(F.col("role_name"), F.col("member_name")),
                           F.lit("membership").alias("kind"), m_stmt.alias("statement"), F.lit(None).cast("string").alias("error"))

    state = F.when(F.col("state_desc") == "GRANT_WITH_GRANT_OPTION", "GRANT").otherwise(F.col("state_desc"))
    on = F.when(F.col("securable_class") == "DATABASE", F.lit(" ")).otherwise(F.concat(
        F.lit(" ON "), F.col("securable_class"), F.lit("::"), F.col("securable_name"),
        F.when(F.col("column_name").isNotNull(), F.concat(F.lit("(["), _ident(F.col("column_name")), F.lit("])"))).otherwise(F.lit("")),
        F.lit(" "),
    ))
    suffix = F.when(F.col("state_desc") == "GRANT_WITH_GRANT_OPTION", F.lit(" WITH GRANT OPTION")).otherwise(F.lit(""))
    g_stmt = F.concat(state, F.lit(" "), F.col("permission_name"), on, F.lit("TO ["), n, F.lit("]"), suffix)
    bad = (F.when(F.col("securable_class").isNull(), F.lit("invalid securable class"))
           .when(F.col("securable_name").isNull(), F.lit("invalid securable name")))
    g = permissions.select(
        *DB_KEY, F.lit(3).alias("__k"),
        *_order(F.col("principal_name"), F.col("securable_class"), F.col("securable_name"), F.col("column_name"), F.col("permission_name"), F.col("state_desc")),
        F.lit("permission").alias("kind"), F.when(bad.isNull(), g_stmt).alias("statement"), bad.alias("error"),
    )
    o_stmt = F.concat(F.lit("ALTER AUTHORIZATION ON DATABASE::["), _ident(F.col("database_name")), F.lit("] TO ["),
                      _ident(F.col("owner_login")), F.lit("]"))
    o = owners.where(F.col("owner_login").isNotNull()).select(
        *DB_KEY, F.lit(4).alias("__k"), *_order(F.col("owner_login")),
        F.lit("owner").alias("kind"), o_stmt.alias("statement"), F.lit(None).cast("string").alias("error"),
    )
    allp = p.unionByName(m).unionByName(g).unionByName(o)
    w = Window.partitionBy(*DB_KEY).orderBy("__k", *[f"__o{i}" for i in range(6)], "statement")
    return allp.select(*DB_KEY, F.row_number().over(w).cast("int").alias("stmt_no"), "kind", "statement", "error")


def _order(*cols: Column) -> list[Column]:
    """Six ordering columns shared by every statement kind, padded with NULLs."""
    padded = list(cols) + [F.lit(None)] * (6 - len(cols))
    return [c.cast("string").alias(f"__o{i}") for i, c in enumerate(padded)]


def roles_above(members: DataFrame) -> DataFrame:
    """``role_principal_id`` and every ``above_id`` it belongs to through roles that are members of roles.

    Each round climbs one level from the pairs found last and keeps only new ones, so cycles end.
    Rounds are as many as roles are nested, and each is checkpointed; users take no part in them.
    """
    shared_dir(members.sparkSession)
    roles = members.select(*DB_KEY, F.col("role_principal_id").alias("member_principal_id")).distinct()
    nested = members.join(roles, [*DB_KEY, "member_principal_id"], "left_semi").select(
        *DB_KEY, F.col("member_principal_id").alias("role_principal_id"), F.col("role_principal_id").alias("above_id"),
    ).distinct().checkpoint()
    step = nested.select(*DB_KEY, F.col("role_principal_id").alias("above_id"), F.col("above_id").alias("next_id"))
    found = newest = nested
    while not newest.isEmpty():
        up = newest.join(step, [*DB_KEY, "above_id"]).select(*DB_KEY, "role_principal_id", F.col("next_id").alias("above_id"))
        newest = up.distinct().join(found, found.columns, "left_anti").checkpoint()
        found = found.unionByName(newest)
    return found


# principals and grants that one task works on, with all permissions that follow from them
TASK_ROWS = 100_000


def effective_permissions(principals: DataFrame, members: DataFrame, grants: DataFrame) -> DataFrame:
    """Permissions each database user holds, by grants to itself, to ``public`` or to any role it belongs to.

    A denial anywhere beats every grant. ``is_direct`` tells whether a row that gives the resulting
    state names the user itself. Rows are dealt over a number of tasks that grows with the tables:
    sizes of compressed shuffles say little about the memory that the permissions of all users take.
    """
    tasks = max(principals.sparkSession.sparkContext.defaultParallelism, (principals.count() + grants.count()) // TASK_ROWS)
    user, grantee = [*DB_KEY, "principal_id"], [*DB_KEY, "grantee_principal_id"]
    users = database_principals(principals.repartition(tasks, *user)).where(
        _ordinary(F.col("name"), F.col("is_fixed_role")) & ~F.col("type_desc").endswith("_ROLE")).select(*user)
    members = members.distinct()
    direct = users.join(members.withColumnRenamed("member_principal_id", "principal_id"), [*DB_KEY, "principal_id"])
    above = direct.join(roles_above(members), [*DB_KEY, "role_principal_id"])
    holders = (users.select("*", F.explode(F.array("principal_id", F.lit(PUBLIC_ID))).alias("grantee_principal_id"))
               .union(direct.select(*DB_KEY, "principal_id", "role_principal_id"))
               .union(above.select(*DB_KEY, "principal_id", "above_id")).distinct())
    permission = ["class_desc", "major_id", "minor_id", "permission_name"]
    denied = F.col("state_desc") == "DENY"
    rows = grants.repartition(tasks, *grantee).groupBy(*grantee, *permission).agg(F.max(denied).alias("denied"))
    own = F.col("principal_id") == F.col("grantee_principal_id")
    held = rows.join(holders.repartition(tasks, *grantee), grantee).repartition(tasks, *user).groupBy(*user, *permission).agg(
        F.max("denied").alias("denied"), F.max(own).alias("own"), F.max(own & F.col("denied")).alias("own_denied"))
    return held.select(*DB_KEY, "principal_id", *permission, F.when(F.col("denied"), "DENY").otherwise("GRANT").alias("state"),
                       F.when(F.col("denied"), F.col("own_denied")).otherwise(F.col("own")).alias("is_direct"))


def replay_check(jobs: DataFrame, permissions: DataFrame, securables: DataFrame) -> DataFrame:
    """Whether each permission of a copy's destination can be replayed on the database restored from its source.

    ``permissions`` are resolved rows. The source needs a securable of the same class and name, and
    a column of the same name for column permissions; letter case and ids do not matter.
    """
    target = ["server_id", "database_name", "lk_class", "lname"]
    named = _named_securables(securables).select(*DB_KEY, "lk_class", "major_id", F.lower("sec_name").alias("lname"))
    names = named.where("lk_class <> 'COLUMN'").select(*target).distinct().withColumn("has_name", F.lit(True))
    columns = named.where("lk_class = 'COLUMN'").select(*DB_KEY, "major_id", F.col("lname").alias("lcolumn"))
    columns = named.where("lk_class = 'OBJECT_OR_COLUMN'").join(columns, [*DB_KEY, "major_id"]).select(
        *target, "lcolumn").distinct().withColumn("has_column", F.lit(True))

    shown = ["principal_name", "permission_name", "state_desc", "class_desc", "major_id", "minor_id"]
    p = permissions.distinct().withColumnsRenamed({"server_id": "dest_server_id", "database_name": "dest_database"})
    j = jobs.select("job_id", "dest_server_id", "dest_database", F.col("source_server_id").alias("server_id"),
                    F.col("source_database").alias("database_name")).join(p, ["dest_server_id", "dest_database"])
    j = j.withColumns({"lk_class": F.col("class_desc"), "lname": F.lower("securable_name"), "lcolumn": F.lower("column_name")})
    j = j.join(names, target, "left").join(columns, [*target, "lcolumn"], "left")
    no_column = lost_column()
    outcome = (F.when(F.col("securable_class").isNull() | F.col("securable_name").isNull() | no_column, "unresolved")
               .when(F.col("class_desc").isin("DATABASE", "DATABASE_PRINCIPAL"), "ok")
               .when(F.col("has_name").isNull(), "missing")
               .when(F.col("column_name").isNotNull() & F.col("has_column").isNull(), "missing column").otherwise("ok"))
    return j.select("job_id", *shown, outcome.alias("outcome")).distinct()


USER_TYPES = ("SQL_USER", "WINDOWS_USER", "WINDOWS_GROUP")


def copied_user_logins(jobs: DataFrame, principals: DataFrame) -> DataFrame:
    """For each copy and each user of its source database, the login that will serve the user at the destination.

    ``outcome`` is the first that applies: ``kept`` (the replaced database has a user of that name with
    a login, which the copy restores), ``same sid``, ``same name`` (logins of the destination server),
    ``missing`` (the source's login must be created) or ``orphaned``. Names match in any case; of
    several logins the smallest name counts. The lookups are aggregated to one row per name or
    security id before they are joined, so no copy multiplies.
    """
    named = with_logins(database_principals(principals).where(_ordinary(F.col("name"), F.col("is_fixed_role"))), principals)
    users = named.where(F.col("type_desc").isin(*USER_TYPES)).select(
        F.col("server_id").alias("source_server_id"), F.col("database_name").alias("source_database"), "principal_id",
        F.col("name").alias("principal_name"), "sid", F.col("login_name").alias("own"), F.lower("name").alias("user_key"), F.lower("login_name").alias("login_key"))
    kept = named.where(F.col("login_name").isNotNull()).groupBy(
        F.col("server_id").alias("dest_server_id"), F.col("database_name").alias("dest_database"), F.lower("name").alias("user_key")).agg(F.min("login_name").alias("kept"))
    logins = principals.where(F.col("database_name").isNull())
    by_sid = login_names(principals).select(F.col("__ls").alias("dest_server_id"), F.col("__sid").alias("sid"), F.col("login_name").alias("by_sid"))
    by_name = logins.groupBy(F.col("server_id").alias("dest_server_id"), F.lower("name").alias("login_key")).agg(F.min("name").alias("by_name"))
    x = jobs.select("job_id", "source_server_id", "source_database", "dest_server_id", "dest_database").join(users, ["source_server_id", "source_database"])
    x = x.join(kept, ["dest_server_id", "dest_database", "user_key"], "left").join(by_sid, ["dest_server_id", "sid"], "left")
    x = x.join(by_name, ["dest_server_id", "login_key"], "left")
    found = {"kept": "kept", "same sid": "by_sid", "same name": "by_name", "missing": "own"}
    outcome = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(name)) for name, c in found.items()], F.lit("orphaned"))
    return x.select("job_id", "principal_id", "principal_name", outcome.alias("outcome"), F.coalesce(*found.values()).alias("login_name"))
