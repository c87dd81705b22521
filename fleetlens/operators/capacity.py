"""Database files and volumes: inventory, free space, shrink ranking and volume matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import SYSTEM_DATABASES, like_any, with_final_backslash
from fleetlens.operators.ordering import number_within, sum_before

PAGE_BYTES = 8192
FILE_KEY = ["server_id", "database_name", "file_id"]

# File type letters by catalog type code: rows, log, filestream, full-text.
FILE_TYPE_LETTERS = {0: "D", 1: "L", 2: "S", 4: "F"}


def distinct_files(db_files: DataFrame) -> DataFrame:
    """One row per (server, database, file); a file collected twice counts once."""
    return db_files.dropDuplicates(FILE_KEY)


def user_files(db_files: DataFrame) -> DataFrame:
    """Distinct files of user databases, leaving out the system databases."""
    return distinct_files(db_files).where(~F.col("database_name").isin(*SYSTEM_DATABASES))


def file_type_letter(type_code: Column) -> Column:
    expr = None
    for code, letter in FILE_TYPE_LETTERS.items():
        expr = F.when(type_code == code, letter) if expr is None else expr.when(type_code == code, letter)
    return expr


def file_inventory(db_files: DataFrame) -> DataFrame:
    """Files with a one-letter type and sizes in bytes (used bytes NULL when unread)."""
    return distinct_files(db_files).select(
        *FILE_KEY, "logical_name", "physical_name",
        file_type_letter(F.col("type_code")).alias("file_type"),
        (F.col("size_pages") * PAGE_BYTES).alias("size_bytes"),
        (F.col("used_pages") * PAGE_BYTES).alias("used_bytes"),
    )


def file_space(db_files: DataFrame) -> DataFrame:
    """Every database's file usage stacked across the fleet, with free pages per file."""
    return distinct_files(db_files).select(
        *FILE_KEY, "logical_name", "type_desc", "size_pages", "used_pages",
        (F.col("size_pages") - F.col("used_pages")).alias("free_pages"),
    )


def rank_files(db_files: DataFrame, min_free_pages: int | None = 128, where: Column | None = None,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Number each server's files for shrinking: logs first, then free pages ascending (NULL last).

    Ties go by database name and file id. The filter applies after numbering, so kept files keep
    their ranks with gaps. ``keep`` names further columns to return.
    """
    files = distinct_files(db_files).select(
        *FILE_KEY, "logical_name", "type_code", "type_desc", "size_pages", "used_pages", *keep,
        (F.col("size_pages") - F.col("used_pages")).alias("free_pages"),
    )
    order = [
        F.when(F.col("type_code") == 1, 0).otherwise(1),
        F.when(F.col("free_pages").isNull(), 1).otherwise(0), F.col("free_pages"),
        F.col("database_name"), F.col("file_id"),
    ]
    ranked = number_within(files, ["server_id"], order, "rank")
    if min_free_pages is not None:
        ranked = ranked.where(F.col("free_pages") >= min_free_pages)
    if where is not None:
        ranked = ranked.where(where)
    return ranked


def shrink_plan(ranked: DataFrame) -> DataFrame:
    """Free megabytes and the shrink statement of each ranked file; other file types get none."""
    name = F.replace(F.col("logical_name"), F.lit("]"), F.lit("]]"))
    rows_cmd = F.concat(
        F.lit("DBCC SHRINKFILE(["), name, F.lit("],1,NOTRUNCATE);DBCC SHRINKFILE(["), name, F.lit("],1,TRUNCATEONLY);")
    )
    log_cmd = F.concat(F.lit("DBCC SHRINKFILE(["), name, F.lit("],1)"))
    action = F.when(F.col("type_desc") == "ROWS", rows_cmd).when(F.col("type_desc") == "LOG", log_cmd)
    return ranked.select(
        *FILE_KEY, "rank", (F.col("free_pages").cast("double") / 128.0).alias("free_mb"), action.alias("action")
    )


def short_volumes(volumes: DataFrame, part: int = 5) -> DataFrame:
    """Fixed volumes with less than one ``part``-th of their size free, and the whole bytes they need to reach it."""
    v = normalized_volumes(volumes).where((F.col("drive_type") == 3) & F.col("free_bytes").isNotNull())
    needed = F.expr(f"total_bytes div {part} + if(total_bytes % {part} > 0, 1, 0)") - F.col("free_bytes")
    return v.select("server_id", "volume_name", needed.alias("needed_bytes")).where("needed_bytes > 0").distinct()


def files_to_shrink(db_files: DataFrame, volumes: DataFrame, short: DataFrame) -> DataFrame:
    """Data and log files to shrink on each short volume, by rank, until they free the bytes it needs."""
    ranked = rank_files(db_files, where=F.col("type_code").isin(0, 1), keep=("physical_name",))
    on_short = match_volume(ranked, volumes).join(short, ["server_id", "volume_name"])
    freed = F.col("free_pages") * PAGE_BYTES
    summed = sum_before(on_short, ["server_id", "volume_name"], "rank", freed, "freed_before")
    return summed.where("freed_before < needed_bytes").withColumn("freed_bytes", freed)


def shrink_outcome(short: DataFrame, taken: DataFrame) -> DataFrame:
    """Per short volume: the files taken, the bytes they free and whether these are enough."""
    sums = taken.groupBy("server_id", "volume_name").agg(F.count(F.lit(1)).alias("files"), F.sum("freed_bytes").alias("freed_bytes"))
    out = short.join(sums, ["server_id", "volume_name"], "left").na.fill(0, ["files", "freed_bytes"])
    return out.select("server_id", "volume_name", "needed_bytes", "files", "freed_bytes",
                      (F.col("freed_bytes") >= F.col("needed_bytes")).alias("reached"))


def normalized_volumes(volumes: DataFrame) -> DataFrame:
    """Volumes with names ending in a backslash."""
    return volumes.withColumn("volume_name", with_final_backslash(F.col("name")))


def match_volume(files: DataFrame, volumes: DataFrame) -> DataFrame:
    """Give each file the same server's volume whose name is the longest prefix of its path.

    Prefixes compare ignoring case; equally long names resolve to the smallest. Files with no
    matching volume keep NULL. Volume names end with a backslash, so only the path's parent folders can
    match: each path is cut into these, and they meet the volumes by equality. The files of a
    server with very many volumes are thus never paired with all of them.
    """
    name = F.struct("volume_name", F.col("free_bytes").alias("volume_free_bytes"))
    vols = normalized_volumes(volumes).groupBy(F.col("server_id").alias("__vs"), F.lower("volume_name").alias("__vl")).agg(F.min(name).alias("__v"))
    parts = F.split(F.lower(F.col("physical_name")), r"\\")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "\\"), F.lit("\\")))
    # a file without any folder in its path keeps one row, without a parent
    key = list(files.columns)
    x = files.select("*", F.explode_outer(F.when(F.size(parts) > 1, parents)).alias("__parent"))
    joined = x.join(vols, (x["server_id"] == vols["__vs"]) & (x["__parent"] == vols["__vl"]), "left")
    longest = F.max_by("__v", F.when(F.col("__v").isNotNull(), F.length("__parent")))
    return joined.groupBy(*key).agg(longest.alias("__v")).select(*key, "__v.volume_name", "__v.volume_free_bytes")


def volumes_in_use(db_files: DataFrame, volumes: DataFrame) -> DataFrame:
    """Distinct volumes holding database files, with their free bytes and file counts."""
    files = distinct_files(db_files).select(*FILE_KEY, "physical_name")
    matched = match_volume(files, volumes).where(F.col("volume_name").isNotNull())
    return matched.groupBy("server_id", "volume_name").agg(
        F.max("volume_free_bytes").alias("free_bytes"), F.count(F.lit(1)).alias("file_count")
    )


def eligible_volumes(
    volumes: DataFrame,
    allowed: list[str] | tuple[str, ...] = ("*",),
    data: list[str] | tuple[str, ...] = (),
    log: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Fixed, non-system, non-boot volumes matching an allowed wildcard, tagged for data or logs.

    ``tags`` holds ``D`` when a data pattern matches and ``L`` when a log pattern matches; an empty
    array means the volume takes any file type.
    """
    v = normalized_volumes(volumes)
    name = F.col("volume_name")
    tags = F.array_compact(F.array(F.when(like_any(name, list(data)), F.lit("D")), F.when(like_any(name, list(log)), F.lit("L"))))
    return v.where(
        (F.col("drive_type") == 3) & ~F.col("is_system") & ~F.col("is_boot") & like_any(name, list(allowed))
    ).select("server_id", F.col("volume_name").alias("name"), "free_bytes", tags.alias("tags"))


def accepts(tags: Column, type_code: Column) -> Column:
    """Whether a tagged volume takes a file: untagged takes any; ``D`` takes rows, ``L`` logs."""
    return (F.size(tags) == 0) | (F.array_contains(tags, "D") & (type_code == 0)) | (
        F.array_contains(tags, "L") & (type_code == 1)
    )


def effective_free(db_files: DataFrame, volumes: DataFrame) -> DataFrame:
    """Free space of fixed volumes plus the size of user-database files about to be replaced."""
    files = user_files(db_files).select(*FILE_KEY, "physical_name", "size_pages")
    matched = match_volume(files, volumes).where(F.col("volume_name").isNotNull())
    reclaim = matched.groupBy(F.col("server_id").alias("__s"), F.col("volume_name").alias("__n")).agg(
        F.sum(F.col("size_pages") * PAGE_BYTES).alias("reclaim")
    )
    fixed = normalized_volumes(volumes).where(F.col("drive_type") == 3)
    out = fixed.join(reclaim, (fixed["server_id"] == reclaim["__s"]) & (fixed["volume_name"] == reclaim["__n"]), "left")
    r = F.coalesce(F.col("reclaim"), F.lit(0)).cast("bigint")
    return out.select(
        "server_id", "volume_name", "free_bytes", r.alias("reclaim_bytes"), (F.col("free_bytes") + r).alias("effective_free_bytes")
    )


def capacity_report(servers: DataFrame, db_files: DataFrame, volumes: DataFrame) -> DataFrame:
    """Per server: fixed volumes and their free bytes, bytes held by files, free inside them and logs."""
    vol = volumes.where(F.col("drive_type") == 3).groupBy(F.col("server_id").alias("__vs")).agg(
        F.count(F.lit(1)).alias("fixed_volumes"), F.sum("free_bytes").alias("free_bytes")
    )
    files = distinct_files(db_files).groupBy(F.col("server_id").alias("__fs")).agg(
        F.sum(F.col("size_pages") * PAGE_BYTES).alias("file_bytes"),
        F.sum((F.col("size_pages") - F.col("used_pages")) * PAGE_BYTES).alias("file_free_bytes"),
        F.sum(F.when(F.col("type_code") == 1, F.col("size_pages") * PAGE_BYTES)).alias("log_bytes"),
    )
    s = servers.select("server_id")
    out = s.join(vol, s["server_id"] == vol["__vs"], "left").join(files, s["server_id"] == files["__fs"], "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select("server_id", z("fixed_volumes"), z("free_bytes"), z("file_bytes"), z("file_free_bytes"), z("log_bytes"))
