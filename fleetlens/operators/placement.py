"""Copy planning: backup choice, file placement on destination volumes and restore paths."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heapify, heapreplace

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import folder_of, normalized_server_name, wildcard_regex, with_final_backslash
from fleetlens.functions.versions import version_parts
from fleetlens.operators.capacity import PAGE_BYTES, user_files
from fleetlens.operators.ordering import number_within
from fleetlens.session import shared_dir


def _job_failed(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.max(F.col("error").isNotNull()).over(Window.partitionBy(*keys))


def place_manual(files: DataFrame, mapping: DataFrame) -> DataFrame:
    """Files placed by a map from logical name (any case) to a full path; unmapped files are errors.

    ``mapping`` holds ``logical_name`` and ``restore_path``. Every file of a database with an
    unmapped file is marked ``job_failed``.
    """
    m = mapping.select(F.lower("logical_name").alias("__ln"), "restore_path").dropDuplicates(["__ln"])
    j = files.join(m, F.lower(files["logical_name"]) == m["__ln"], "left").drop("__ln")
    j = j.withColumn("error", F.when(F.col("restore_path").isNull(), F.lit("no mapping")))
    return j.withColumn("job_failed", _job_failed(j, ["server_id", "database_name"]))


def ring_jobs(holders: DataFrame, key: str = "server_id") -> DataFrame:
    """Pair each holder with the next one in key order, the last with the first (a lone one with itself).

    The successor comes from a range-partitioned ordering: within a partition by ``lead``, and
    across partition edges from a table of one row per partition.
    """
    ordered = holders.select(key).distinct().repartitionByRange(key).withColumn("__pid", F.spark_partition_id())
    # task ids must be the same in both uses below, so they are written once to the shared folder
    shared_dir(holders.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    edges = ordered.groupBy("__pid").agg(F.min(key).alias("__first"))
    w_edges = Window.orderBy("__pid")
    edges = edges.select(
        "__pid", F.lead("__first").over(w_edges).alias("__next_first"), F.first("__first").over(
            w_edges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("__global_first"),
    )
    w = Window.partitionBy("__pid").orderBy(key)
    local = ordered.withColumn("__lead", F.lead(key).over(w))
    j = local.join(edges, "__pid")
    dest = F.coalesce(F.col("__lead"), F.col("__next_first"), F.col("__global_first"))
    return j.select(F.col(key), dest.alias("dest_" + key))


def place_existing(source_files: DataFrame, dest_files: DataFrame, jobs: DataFrame) -> DataFrame:
    """Folders for restored files from the destination database's existing files.

    A file takes the folder of the destination file with the same logical name (any case), else
    the smallest folder among all destination files.
    """
    d = dest_files.select(
        F.col("server_id").alias("dest_server_id"), F.lower("logical_name").alias("__ln"),
        folder_of(F.col("physical_name")).alias("__folder"),
    )
    by_name = d.groupBy("dest_server_id", "__ln").agg(F.min("__folder").alias("__same"))
    fallback = d.groupBy(F.col("dest_server_id").alias("__ds")).agg(F.min("__folder").alias("__any"))
    s = source_files.join(jobs, "server_id").withColumn("__ln", F.lower("logical_name"))
    j = s.join(by_name, ["dest_server_id", "__ln"], "left").join(fallback, F.col("dest_server_id") == F.col("__ds"), "left")
    return j.select(
        "server_id", "file_id", "dest_server_id", "logical_name",
        F.coalesce("__same", "__any").alias("folder"),
        F.when(F.col("__same").isNotNull(), "same name").when(F.col("__any").isNotNull(), "fallback").alias("source"),
    )


def forced_folders(volumes: DataFrame) -> DataFrame:
    """Folders for round-robin placement: fixed, non-system volumes, names ending in a backslash."""
    return volumes.where((F.col("drive_type") == 3) & ~F.col("is_system")).select(
        "server_id", with_final_backslash(F.col("name")).alias("folder")
    ).distinct()


def place_round_robin(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Each server's k-th file (by database name, file id) goes to folder ((k - 1) mod n) + 1.

    Folders are numbered by name; a server with no folder leaves its files without one.
    """
    f = number_within(files, ["server_id"], [F.col("database_name"), F.col("file_id")], "__k")
    vw = Window.partitionBy("server_id").orderBy("folder")
    v = folders.withColumn("__j", F.row_number().over(vw)).withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("server_id")))
    counts = v.select(F.col("server_id").alias("__cs"), "__n").distinct()
    f = f.join(counts, f["server_id"] == counts["__cs"], "left").withColumn(
        "__slot", F.when(F.col("__n").isNotNull(), F.pmod(F.col("__k") - 1, F.col("__n")) + 1))
    vv = v.select(F.col("server_id").alias("__vs"), "__j", "folder")
    j = f.join(vv, (f["server_id"] == vv["__vs"]) & (f["__slot"] == vv["__j"]), "left")
    return j.select(*[c for c in files.columns], "folder")


_PLACED_SCHEMA = "server_id bigint, database_name string, file_id int, volume_name string, free_after bigint, error string"
_PLACED_COLS = ["server_id", "database_name", "file_id", "volume_name", "free_after", "error"]


def _place_server(files: pd.DataFrame, vols: pd.DataFrame) -> pd.DataFrame:
    """Greedy placement on one server: biggest file first onto the roomiest volume that fits.

    Each choice changes the free space the next one sees, so files are placed one after another;
    servers are independent. Volumes that accept the same file types share a heap with the roomiest
    on top, so a file costs about log2(volumes) steps.
    """
    files = files.sort_values(["size_bytes", "database_name", "file_id"], ascending=[False, True, True], kind="stable")
    vols = vols.sort_values("name", kind="stable")
    names = vols["name"].tolist()
    heaps: dict[tuple[bool, bool, bool], list[tuple[int, int]]] = {}
    for i, (free, tags) in enumerate(zip(vols["free_bytes"].tolist(), vols["tags"])):
        tags = set(tags) if tags is not None else set()
        # what the volume accepts: data files, log files, all others
        heaps.setdefault((not tags or "D" in tags, not tags or "L" in tags, not tags), []).append((-int(free), i))
    for heap in heaps.values():
        heapify(heap)
    open_to = [[heap for accepts, heap in heaps.items() if accepts[kind]] for kind in range(3)]
    out_vol, out_free, out_err = [], [], []
    for size, type_code in zip(files["size_bytes"].tolist(), files["type_code"].tolist()):
        # equally free volumes follow each other by name
        best = min(open_to[{0: 0, 1: 1}.get(type_code, 2)], key=lambda heap: heap[0], default=None)
        if best is None or not -best[0][0] >= size:
            out_vol.append(None)
            out_free.append(None)
            out_err.append("no volume")
        else:
            free, i = best[0]
            heapreplace(best, (free + int(size), i))
            out_vol.append(names[i])
            out_free.append(-free - int(size))
            out_err.append(None)
    return pd.DataFrame({
        "server_id": files["server_id"].to_numpy(),
        "database_name": files["database_name"].to_numpy(),
        "file_id": files["file_id"].to_numpy(),
        "volume_name": out_vol,
        "free_after": pd.array(out_free, dtype="Int64"),
        "error": out_err,
    })


def _place_servers(pdf: pd.DataFrame) -> pd.DataFrame:
    parts = []
    for _, g in pdf.groupby("server_id", sort=False):
        files = g[g["__kind"] == 0]
        if len(files):
            parts.append(_place_server(files, g[g["__kind"] == 1]))
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=_PLACED_COLS)


def _place_partition(batches):
    """Place the servers of a partition sorted by server; batches of the last server are held until it ends."""
    held, server = [], None
    for pdf in batches:
        if pdf.empty:
            continue
        last = pdf["server_id"].iloc[-1]
        if last == server:
            held.append(pdf)
            continue
        open_rows = pdf["server_id"] == last
        done = pd.concat([*held, pdf[~open_rows]], ignore_index=True)
        if len(done):
            yield _place_servers(done)
        held, server = [pdf[open_rows]], last
    if held:
        yield _place_servers(pd.concat(held, ignore_index=True))


def place_biggest_first(files: DataFrame, volumes: DataFrame) -> DataFrame:
    """Plan every destination server at once, biggest file first onto the eligible volume with most room.

    Files and volumes are stacked and hash-partitioned by server, then each partition places its
    servers in pandas, many servers per call; one server's files and volumes stay in one task.
    Ties between equally free volumes go to the smaller name. A file that fits nowhere gets
    error ``no volume`` and placing goes on; its database is marked ``job_failed``.
    """
    from fleetlens.session import ship_package

    ship_package(files.sparkSession)
    f = files.select("server_id", F.lit(0).alias("__kind"), "database_name", "file_id", "type_code", "size_bytes",
                     F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("free_bytes"),
                     F.lit(None).cast("array<string>").alias("tags"))
    v = volumes.where(F.col("free_bytes").isNotNull()).select(
        "server_id", F.lit(1).alias("__kind"), F.lit(None).cast("string").alias("database_name"),
        F.lit(None).cast("int").alias("file_id"), F.lit(None).cast("int").alias("type_code"),
        F.lit(None).cast("bigint").alias("size_bytes"), "name", "free_bytes", "tags")
    both = f.unionByName(v).repartition("server_id").sortWithinPartitions("server_id", "__kind")
    placed = both.mapInPandas(_place_partition, _PLACED_SCHEMA)
    return placed.withColumn("job_failed", _job_failed(placed, ["server_id", "database_name"]))


def file_extension(type_code: Column, file_id: Column) -> Column:
    """Restore file extension: ``.ldf`` for logs, ``.mdf``/``.ndf`` for data, none for streams and full-text."""
    return (F.when(type_code == 1, ".ldf").when((type_code == 0) & (file_id == 1), ".mdf").when(type_code == 0, ".ndf")
            .when(type_code.isin(2, 4), "").otherwise(".unkext"))


def restore_paths(placed: DataFrame, rules: Mapping[str, str], default_folder: str, dest_name: Column) -> DataFrame:
    """Full restore paths: volume, mapped or default folder, database and logical name, extension.

    ``rules`` maps volume wildcards to folders; two matching rules are an error, as is a file
    without a volume.
    """
    vol = F.col("volume_name")
    hits = F.array_compact(F.array(*[F.when(vol.rlike(wildcard_regex(p)), F.lit(folder)) for p, folder in rules.items()]))
    folder = F.when(F.size(hits) == 1, F.element_at(hits, 1)).otherwise(F.lit(default_folder))
    path = F.concat(vol, folder, dest_name, F.lit("."), F.translate(F.col("logical_name"), "\\", "_"),
                    file_extension(F.col("type_code"), F.col("file_id")))
    err = F.when(vol.isNull(), "no volume").when(F.size(hits) > 1, "multiple mapped folders")
    return placed.select("*", F.when(err.isNull(), path).alias("restore_path"), err.alias("error"))


def latest_backup(backups: DataFrame, mask: str, since: Column) -> DataFrame:
    """Newest backup per database matching a wildcard mask (any case) written at or after ``since``.

    Ties go to the smaller file name, then folder; the choice is one aggregate per database.
    """
    ok = F.col("file_name").rlike(wildcard_regex(mask)) & F.col("last_write_time").isNotNull() & (F.col("last_write_time") >= since)
    order = F.struct((F.lit("3000-01-01").cast("timestamp_ntz") - F.col("last_write_time")).alias("t"), "file_name", "folder")
    return backups.where(ok).groupBy("server_id", "database_name").agg(
        F.min_by(F.struct("file_name", "folder", "last_write_time"), order).alias("__b")
    ).select("server_id", "database_name", "__b.file_name", "__b.folder", "__b.last_write_time")


def named_backup_prefix(server_name: Column) -> Column:
    """File-name prefix of an instance's copy backups: connection name without port, ``\\`` as ``_``."""
    return F.translate(normalized_server_name(server_name), "\\", "_")


def choose_source(jobs: DataFrame, candidates: DataFrame, order: Sequence[str], must_use: bool = True) -> DataFrame:
    """The first available backup source per job, in the given order of source codes.

    ``candidates`` holds ``server_id, database_name, source, file_name`` rows, at most one per
    job and source. Without a candidate the job gets ``no source`` under must-use, or ``S`` (a
    new backup) otherwise.
    """
    pos = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("source"))
    c = candidates.where(pos > 0).withColumn("__pos", pos)
    best = c.groupBy(F.col("server_id").alias("__s"), F.col("database_name").alias("__d")).agg(
        F.min_by(F.struct("source", "file_name"), "__pos").alias("__b"))
    j = jobs.join(best, (jobs["server_id"] == best["__s"]) & (jobs["database_name"] == best["__d"]), "left")
    miss = F.col("__b").isNull()
    return j.select(
        "server_id", "database_name",
        F.when(miss, F.lit(None if must_use else "S")).otherwise(F.col("__b.source")).alias("source"),
        F.col("__b.file_name").alias("file_name"),
        F.when(miss & F.lit(must_use), F.lit("no source")).alias("error"),
    )


def backup_manifest(jobs: DataFrame, folder: str, stamp: str) -> DataFrame:
    """Copy-backup file names and options per job: the source backup and the destination safety copy.

    Copy-only needs a major version above 8 for the source and at least 9 for the safety copy;
    compression needs 10. An unparsable version leaves both options unknown.
    """
    major = version_parts(F.col("product_version"))["major"]
    p = F.translate(F.concat(F.trim("server_name"), F.lit("."), F.col("database_name")), "\\", "_")
    src = F.struct(F.lit("source").alias("kind"), F.concat(F.lit(folder), p, F.lit("." + stamp + ".FORCOPY.bak")).alias("path"),
                   (major > 8).alias("copy_only"), (major >= 10).alias("compression"))
    safety = F.struct(F.lit("safety").alias("kind"), F.concat(F.lit(folder), p, F.lit("." + stamp + ".bak")).alias("path"),
                      (major >= 9).alias("copy_only"), (major >= 10).alias("compression"))
    return jobs.select("server_id", "database_name", F.explode(F.array(src, safety)).alias("__m")).select(
        "server_id", "database_name", "__m.kind", "__m.path", "__m.copy_only", "__m.compression")


def distinct_user_files(db_files: DataFrame) -> DataFrame:
    """Distinct user-database files with sizes in bytes."""
    return user_files(db_files).withColumn("size_bytes", F.col("size_pages") * PAGE_BYTES)



# Names of copy backups end like this, without or with the time of the backup.
COPY_BACKUP_ENDS = (r"(?i)\.FORCOPY\.bak\z", r"(?i)\.[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{6}\.FORCOPY\.bak\z")


def newest_copy_backups(jobs: DataFrame, servers: DataFrame, files: DataFrame, since: Column) -> DataFrame:
    """For each copy, the newest backup of its source database among the files found in any folder.

    ``files`` has ``folder``, ``file_name`` and ``modified``. A backup is named after its server and
    database, in any case, and may have a time in its name. Since a database may itself be
    named like a time, each file is filed under its name with and without that part, and jobs meet
    files by equality. Ties of the second go to the smaller file name, then the smaller folder.
    """
    name = F.col("file_name")
    stems = F.array_compact(F.array(*[F.when(name.rlike(e), F.lower(F.regexp_replace(name, e, ""))) for e in COPY_BACKUP_ENDS]))
    found = files.where(F.col("modified") >= since).select("folder", name, F.unix_seconds("modified").alias("second"), F.explode(stems).alias("stem"))
    best = found.groupBy("stem").agg(F.min_by(F.struct("file_name", "folder"), F.struct(-F.col("second"), "file_name", "folder")).alias("best"))
    sources = servers.select(F.col("server_id").alias("source_server_id"), named_backup_prefix(F.col("server_name")).alias("prefix"))
    wanted = F.lower(F.concat("prefix", F.lit("."), F.translate("source_database", "\\", "_")))
    x = jobs.select("job_id", "source_server_id", "source_database").join(sources, "source_server_id", "left").withColumn("stem", wanted)
    return x.join(best, "stem", "left").select("job_id", "best.file_name", "best.folder")
