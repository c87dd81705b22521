"""Instance inventory: registered servers, entity-attribute-value properties and the group tree."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.versions import skip_reason, version_number, version_parts
from fleetlens.session import shared_dir
from fleetlens.sources.literals import rows_frame


def instances(servers: DataFrame, self_name: str) -> DataFrame:
    """Registered servers plus the central server itself as id -1 with description ``CMS``."""
    spark = servers.sparkSession
    registered = servers.select(
        "server_id", F.col("name").alias("display_name"), F.col("server_name").alias("connection_name"), "description"
    )
    me = rows_frame(
        spark, [(-1, self_name, self_name, "CMS")],
        "server_id bigint, display_name string, connection_name string, description string",
    )
    return registered.unionByName(me)


def normalized_properties(values: DataFrame) -> DataFrame:
    """Property rows with names trimmed and lower-cased and values trimmed, empty text as NULL."""
    return values.select(
        "server_id",
        F.lower(F.trim("prop_name")).alias("prop_name"),
        F.nullif(F.trim("prop_value"), F.lit("")).alias("prop_value"),
    )


def pivot_properties(servers: DataFrame, values: DataFrame, catalog: Sequence[str]) -> DataFrame:
    """One row per registered server and one column per catalog property.

    A column holds the greatest trimmed, non-empty value in binary order. Catalog names are given
    up front, so the pivot is a single grouped aggregate with no pass to discover names, and
    servers without properties still get a row.
    """
    props = normalized_properties(values).where(F.col("prop_name").isin(*catalog) & F.col("prop_value").isNotNull())
    wide = props.groupBy(F.col("server_id").alias("__sid")).agg(
        *[F.max(F.when(F.col("prop_name") == p, F.col("prop_value"))).alias(p) for p in catalog]
    )
    s = servers.select("server_id")
    return s.join(wide, s["server_id"] == wide["__sid"], "left").select("server_id", *catalog)


def property_grid(servers: DataFrame, values: DataFrame, catalog: Sequence[str]) -> DataFrame:
    """One row per registered server, catalog property and distinct value; NULL when it has none."""
    props = normalized_properties(values).where(F.col("prop_name").isin(*catalog) & F.col("prop_value").isNotNull())
    props = props.select(F.col("server_id").alias("__sid"), F.col("prop_name").alias("__p"), "prop_value").distinct()
    grid = servers.select("server_id", F.explode(F.array(*[F.lit(p) for p in catalog])).alias("prop_name"))
    cond = (grid["server_id"] == props["__sid"]) & (grid["prop_name"] == props["__p"])
    return grid.join(props, cond, "left").select("server_id", "prop_name", "prop_value")


def find_instances(wide: DataFrame, where: Mapping[str, str] | Column | str | None = None) -> DataFrame:
    """Servers whose pivoted properties satisfy every equality of a map, or a SQL predicate.

    Map entries compare trimmed text ignoring case; a missing property never matches. No filter
    keeps every server.
    """
    if where is None:
        return wide
    if isinstance(where, str):
        return wide.where(F.expr(where))
    if isinstance(where, Column):
        return wide.where(where)
    cond = F.lit(True)
    for name, value in where.items():
        cond = cond & F.coalesce(F.lower(F.trim(F.col(name))) == F.lit(str(value).strip().lower()), F.lit(False))
    return wide.where(cond)


def climb(nodes: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Repeat ``step`` until no group has a ``jump`` left, and return what the groups then hold.

    ``nodes`` has ``id`` and ``jump``, a group above it, first its parent. A step takes over what the
    group at ``jump`` holds and then jumps as far again, so a tree of any depth takes about
    log2(depth) steps of one row per group. Every step is checkpointed to the shared folder. A
    group that still jumps after log2(groups) steps is on a cycle or below one, which is an error.
    """
    shared_dir(nodes.sparkSession)
    steps = 0
    while True:
        nodes = nodes.checkpoint()
        size, open_, last = nodes.agg(F.count(F.lit(1)), F.count("jump"), F.min("jump")).first()
        if not open_:
            return nodes
        if 1 << steps > size:
            raise ValueError(f"the group tree has a cycle through group {last}")
        nodes, steps = step(nodes), steps + 1


def group_paths(groups: DataFrame) -> DataFrame:
    """Path of every group: the names of it and its ancestors below the root, outermost first.

    A path stops below a group without parent (the root, never named) or at a parent missing from
    the table.
    """
    named = groups.where(F.col("parent_id").isNotNull())
    known = named.select(F.col("server_group_id").alias("above"))
    x = named.join(known, F.col("parent_id") == F.col("above"), "left").select(
        F.col("server_group_id").alias("id"), F.col("above").alias("jump"), F.col("name").alias("path"), F.lit(1).alias("depth"), F.col("name").alias("top_group"))

    def step(x: DataFrame) -> DataFrame:
        up = x.select(F.col("id").alias("above"), *[F.col(c).alias(f"up_{c}") for c in ("jump", "path", "depth", "top_group")])
        return x.join(up, F.col("jump") == F.col("above"), "left").select(
            "id", F.col("up_jump").alias("jump"), F.concat_ws("/", "up_path", "path").alias("path"),
            (F.col("depth") + F.coalesce("up_depth", F.lit(0))).alias("depth"), F.coalesce("up_top_group", "top_group").alias("top_group"))

    none = F.lit(None).cast("string")
    roots = groups.where(F.col("parent_id").isNull()).select("server_group_id", none.alias("path"), F.lit(0).alias("depth"), none.alias("top_group"))
    return climb(x, step).select(F.col("id").alias("server_group_id"), "path", "depth", "top_group").unionByName(roots)


def hierarchy_paths(servers: DataFrame, groups: DataFrame) -> DataFrame:
    """``group/subgroup/name`` for every server whose group is known, with its depth and top group."""
    gp = group_paths(groups).withColumnRenamed("server_group_id", "__gid")
    s = servers.select("server_id", "name", "server_group_id", "product_version")
    j = s.join(gp, s["server_group_id"] == gp["__gid"])
    path = F.when(F.col("path").isNull(), F.col("name")).otherwise(F.concat(F.col("path"), F.lit("/"), F.col("name")))
    return j.select("server_id", path.alias("path"), "depth", "top_group", "product_version")


def group_server_counts(servers: DataFrame, groups: DataFrame) -> DataFrame:
    """Servers per group, directly and in the whole subtree below it.

    Each group first holds its own servers. A step adds what the groups hold that jump to it: after
    ``k`` steps it has the servers of all groups less than ``2 ** k`` levels below, each once.
    """
    direct = servers.groupBy(F.col("server_group_id").alias("own")).agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    known = groups.select(F.col("server_group_id").alias("above"))
    x = groups.join(known, F.col("parent_id") == F.col("above"), "left").join(direct, F.col("server_group_id") == F.col("own"), "left").select(
        F.col("server_group_id").alias("id"), F.col("above").alias("jump"), n.alias("direct"), n.alias("held"))

    def step(x: DataFrame) -> DataFrame:
        below = x.where(F.col("jump").isNotNull()).groupBy(F.col("jump").alias("to")).agg(F.sum("held").alias("more"))
        up = x.select(F.col("id").alias("above"), F.col("jump").alias("next"))
        return x.join(below, F.col("id") == F.col("to"), "left").join(up, F.col("jump") == F.col("above"), "left").select(
            "id", F.col("next").alias("jump"), "direct", (F.col("held") + F.coalesce("more", F.lit(0))).alias("held"))

    return climb(x, step).select(F.col("id").alias("server_group_id"), F.col("direct").alias("direct_servers"), F.col("held").alias("subtree_servers"))


def with_version(servers: DataFrame, text: str = "product_version") -> DataFrame:
    """Servers with parsed version parts and the exact numeric version."""
    parts = version_parts(F.col(text))
    return servers.withColumn("__v", parts).withColumn("version_number", version_number(F.col("__v")))


def version_gate(servers: DataFrame, minimum: str | None, maximum: str | None) -> DataFrame:
    """Servers with ``selected`` inside inclusive version bounds and a reason for each skip."""
    v = with_version(servers)
    reason = skip_reason(F.col("__v"), minimum, maximum)
    return v.withColumn("skip_reason", reason).withColumn("selected", F.col("skip_reason").isNull())


def version_inventory(servers: DataFrame) -> DataFrame:
    """Servers counted per parsed version; all unparsable versions form one row of NULL parts."""
    v = with_version(servers)
    return v.groupBy(
        F.col("__v.major").alias("major"), F.col("__v.minor").alias("minor"),
        F.col("__v.build").alias("build"), F.col("__v.revision").alias("revision"),
    ).agg(F.first("version_number").alias("version_number"), F.count(F.lit(1)).alias("servers"))


def property_usage(servers: DataFrame, values: DataFrame, catalog: Sequence[str]) -> DataFrame:
    """Catalog properties with how many registered servers carry each and how many distinct values."""
    props = normalized_properties(values).where(F.col("prop_name").isin(*catalog) & F.col("prop_value").isNotNull())
    reg = servers.select("server_id")
    props = props.join(reg, "server_id", "left_semi")
    per_server = props.groupBy("server_id", "prop_name").agg(F.max("prop_value").alias("v"))
    usage = per_server.groupBy(F.col("prop_name").alias("__p")).agg(
        F.count(F.lit(1)).alias("servers"), F.countDistinct("v").alias("distinct_values")
    )
    spark = servers.sparkSession
    cat = rows_frame(spark, [(p, i) for i, p in enumerate(catalog)], "prop_name string, position int")
    out = cat.join(usage, cat["prop_name"] == usage["__p"], "left")
    return out.select(
        "prop_name", "position",
        F.coalesce(F.col("servers"), F.lit(0)).cast("bigint").alias("servers"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def property_conflicts(values: DataFrame) -> DataFrame:
    """(server, property) pairs holding several distinct values, with the one the pivot keeps."""
    props = normalized_properties(values).where(F.col("prop_value").isNotNull())
    g = props.groupBy("server_id", "prop_name").agg(F.sort_array(F.collect_set("prop_value")).alias("prop_values"))
    return g.where(F.size("prop_values") >= 2).select(
        "server_id", "prop_name", "prop_values", F.element_at("prop_values", -1).alias("chosen")
    )


def merge_properties(values: DataFrame) -> DataFrame:
    """Current value per (server, property): names normalized, greatest non-NULL value kept."""
    props = normalized_properties(values)
    return props.groupBy("server_id", "prop_name").agg(F.max("prop_value").alias("prop_value"))
