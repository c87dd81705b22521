"""Copy plans: one placement strategy for each copy job, and a restore path for each of its files.

Space is planned as if every job that can run does: replaced databases give their space back, and
files placed by one strategy leave less room for the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import folder_of, with_final_backslash
from fleetlens.operators.capacity import PAGE_BYTES, match_volume, normalized_volumes, user_files
from fleetlens.operators.placement import file_extension, place_biggest_first
from fleetlens.session import shared_dir

JOB = ["job_id", "source_server_id", "source_database", "dest_server_id", "dest_database", "strategy"]
PLACED = [*JOB, "file_id", "logical_name", "size_bytes", "restore_path", "error"]


def _with_flag(df: DataFrame, known: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether ``known`` has a row with the same values in all of its columns."""
    return df.join(known.distinct().withColumn(name, F.lit(True)), known.columns, "left").na.fill(False, [name])


def choose_strategies(jobs: DataFrame, servers: DataFrame, db_files: DataFrame, file_maps: DataFrame,
                      folder_rules: DataFrame) -> DataFrame:
    """Jobs with the first strategy that applies, or with the reason why they cannot run.

    The order is: no move, manual (the job has a file map), existing (the replaced database's
    folders), forced folders, disk volumes. A missing flag counts as false. Of several jobs that
    restore the same database, the one with the smallest id runs.
    """
    dbs = user_files(db_files).select("server_id", "database_name")
    j = _with_flag(jobs, dbs.toDF("source_server_id", "source_database"), "has_source")
    j = _with_flag(j, dbs.toDF("dest_server_id", "dest_database"), "replaces")
    j = _with_flag(j, servers.select(F.col("server_id").alias("dest_server_id")), "registered")
    j = _with_flag(j, file_maps.select("job_id"), "has_map")
    j = _with_flag(j, folder_rules.select("job_id"), "has_rules")
    first = j.where("has_source AND registered").groupBy("dest_server_id", "dest_database").agg(F.min("job_id").alias("first_job"))
    j = j.join(first, ["dest_server_id", "dest_database"], "left").na.fill(False, ["no_reloc", "use_existing", "force_folders"])
    error = (F.when(~F.col("has_source"), "no source files").when(~F.col("registered"), "unknown destination")
             .when(F.col("first_job") < F.col("job_id"), "destination taken"))
    strategy = (F.when(F.col("no_reloc"), "no move").when(F.col("has_map"), "manual")
                .when(F.col("use_existing") & F.col("replaces"), "existing")
                .when(F.col("force_folders") & F.col("has_rules"), "forced folders").otherwise("disk volumes"))
    return j.withColumn("error", error).withColumn("strategy", F.when(F.col("error").isNull(), strategy)).select(*JOB, "error")


def _mapped(files: DataFrame, file_maps: DataFrame) -> DataFrame:
    """Files at the path that their job's map gives for their logical name."""
    m = file_maps.groupBy("job_id", F.lower("logical_name").alias("lname")).agg(F.min("restore_path").alias("restore_path"))
    j = files.withColumn("lname", F.lower("logical_name")).join(m, ["job_id", "lname"], "left")
    return j.withColumn("error", F.when(F.col("restore_path").isNull(), "no mapping"))


def _beside_existing(files: DataFrame, db_files: DataFrame) -> DataFrame:
    """Files in the folder of the replaced file of the same logical name, else in the database's first folder."""
    d = user_files(db_files).select(F.col("server_id").alias("dest_server_id"), F.col("database_name").alias("dest_database"),
                                    F.lower("logical_name").alias("lname"), folder_of(F.col("physical_name")).alias("folder"))
    key = ["dest_server_id", "dest_database"]
    same = d.groupBy(*key, "lname").agg(F.min("folder").alias("same_name"))
    j = files.withColumn("lname", F.lower("logical_name")).join(same, [*key, "lname"], "left")
    j = j.join(d.groupBy(*key).agg(F.min("folder").alias("any_name")), key, "left")
    return j.withColumns({"restore_path": F.concat(F.coalesce("same_name", "any_name"), "file_name"), "error": F.lit(None).cast("string")})


def _in_forced_folders(files: DataFrame, folder_rules: DataFrame) -> DataFrame:
    """Files of a job dealt in turn, by file id, to the job's folders in name order."""
    folders = folder_rules.groupBy("job_id").agg(F.array_sort(F.collect_set(with_final_backslash(F.col("path")))).alias("folders"))
    turn = F.row_number().over(Window.partitionBy("job_id").orderBy("file_id")) - 1
    j = files.withColumn("turn", turn).join(folders, "job_id")
    folder = F.get("folders", F.col("turn") % F.size("folders"))
    return j.withColumns({"restore_path": F.concat(folder, "file_name"), "error": F.lit(None).cast("string")})


def _like_pattern(wildcard: Column) -> Column:
    """A ``LIKE`` pattern for a wildcard (``*`` and ``?``) held in a column."""
    for text, like in (("\\", "\\\\"), ("%", "\\%"), ("_", "\\_"), ("*", "%"), ("?", "_")):
        wildcard = F.replace(wildcard, F.lit(text), F.lit(like))
    return wildcard


def _on_volumes(files: DataFrame, room: DataFrame, eligible: DataFrame, folder_rules: DataFrame, default_folder: str) -> DataFrame:
    """Files placed biggest first on the volumes with most room left, in the folder the job's rules name for the volume."""
    key = ["dest_server_id", "dest_database", "file_id"]
    vols = eligible.drop("free_bytes").join(room.withColumnRenamed("volume_name", "name"), ["server_id", "name"])
    placed = place_biggest_first(files.withColumnsRenamed({"dest_server_id": "server_id", "dest_database": "database_name"}), vols)
    j = files.join(placed.select("server_id", "database_name", "file_id", "volume_name").toDF(*key, "volume_name"), key)
    name = F.when(F.col("volume_name").endswith("*"), F.col("volume_name")).otherwise(with_final_backslash(F.col("volume_name")))
    rules = folder_rules.select("job_id", _like_pattern(F.lower(name)).alias("pattern"), with_final_backslash(F.col("path")).alias("folder"))
    used = j.select("job_id", "volume_name").distinct().join(rules, "job_id").where("lower(volume_name) LIKE pattern")
    used = used.groupBy("job_id", "volume_name").agg(F.min("folder").alias("folder"), F.count_distinct("folder").alias("folders"))
    j = j.join(used, ["job_id", "volume_name"], "left")
    error = F.when(F.col("volume_name").isNull(), "no volume").when(F.col("folders") > 1, "multiple mapped folders")
    path = F.concat("volume_name", F.coalesce("folder", F.lit(default_folder)), "file_name")
    return j.withColumn("error", error).withColumn("restore_path", F.when(F.col("error").isNull(), path))


def plan_files(jobs: DataFrame, db_files: DataFrame, volumes: DataFrame, eligible: DataFrame, file_maps: DataFrame,
               folder_rules: DataFrame, default_folder: str) -> DataFrame:
    """A restore path or an error for every file of jobs with a strategy; jobs that cannot run keep one row.

    Files whose place is given (all strategies but disk volumes) come first. Where they exceed a
    volume's room, each of them on it gets ``not enough space``; the other files share what is left.
    ``job_failed`` marks all files of a job with an error. Jobs and given places are used several
    times, so they are checkpointed.
    """
    shared_dir(jobs.sparkSession)
    jobs = jobs.checkpoint()
    files = user_files(db_files).withColumn("size_bytes", F.col("size_pages") * PAGE_BYTES)
    file_name = F.concat("dest_database", F.lit("."), F.translate("logical_name", "\\", "_"), file_extension(F.col("type_code"), F.col("file_id")))
    jf = jobs.where("strategy IS NOT NULL").drop("error").join(
        files.withColumnsRenamed({"server_id": "source_server_id", "database_name": "source_database"}),
        ["source_server_id", "source_database"]).withColumn("file_name", file_name)

    def of(strategy: str) -> DataFrame:
        return jf.where(F.col("strategy") == strategy)

    unmoved = of("no move").withColumns({"restore_path": F.col("physical_name"), "error": F.lit(None).cast("string")})
    given = _stack([unmoved, _mapped(of("manual"), file_maps), _beside_existing(of("existing"), db_files),
                    _in_forced_folders(of("forced folders"), folder_rules)], PLACED).checkpoint()

    dest = {"dest_server_id": "server_id", "dest_database": "database_name"}
    replaced = files.join(jobs.where("strategy IS NOT NULL").select(*dest).withColumnsRenamed(dest), ["server_id", "database_name"], "left_semi")
    at = ["server_id", "database_name", "file_id", "physical_name", "size_bytes"]
    freed = match_volume(replaced.select(*at), volumes)
    taken = match_volume(given.withColumnsRenamed({**dest, "restore_path": "physical_name"}).select(*at), volumes)
    change = freed.select("server_id", "volume_name", "size_bytes").union(taken.select("server_id", "volume_name", -F.col("size_bytes")))
    change = change.groupBy("server_id", "volume_name").agg(F.sum("size_bytes").alias("change"))
    room = normalized_volumes(volumes).select("server_id", "volume_name", "free_bytes").distinct().join(
        change, ["server_id", "volume_name"], "left")
    room = room.select("server_id", "volume_name", (F.col("free_bytes") + F.coalesce("change", F.lit(0))).alias("free_bytes"))

    checked = taken.drop("volume_free_bytes").join(room, ["server_id", "volume_name"], "left").select(
        F.col("server_id").alias("dest_server_id"), F.col("database_name").alias("dest_database"), "file_id",
        F.when(F.col("volume_name").isNull(), "no volume").when(F.col("free_bytes") < 0, "not enough space").alias("space_error"))
    given = given.join(checked, ["dest_server_id", "dest_database", "file_id"]).withColumn("error", F.coalesce("error", "space_error"))

    spread = _on_volumes(of("disk volumes"), room, eligible, folder_rules, default_folder)
    idle = jobs.where("strategy IS NULL").withColumns({
        "file_id": F.lit(None).cast("int"), "logical_name": F.lit(None).cast("string"),
        "size_bytes": F.lit(None).cast("bigint"), "restore_path": F.lit(None).cast("string")})
    failed = F.max(F.col("error").isNotNull()).over(Window.partitionBy("job_id"))
    return _stack([given, spread, idle], PLACED).withColumn("job_failed", failed)


def _stack(frames: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [f.select(*columns) for f in frames])
