"""Session snapshots: blocking chains, latest snapshots and connections to close."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_KEY = ["server_id", "snapshot_ts"]
BLOCKERS_SCHEMA = "server_id bigint, snapshot_ts timestamp_ntz, session_id int, blocked_count bigint, is_head boolean, rank int"


def distinct_sessions(snapshots: DataFrame) -> DataFrame:
    """One row per session of a snapshot; a row collected twice counts once."""
    return snapshots.dropDuplicates(["server_id", "snapshot_ts", "session_id"])


def wait_links(snapshots: DataFrame) -> DataFrame:
    """``(session_id, blocker_id)`` for sessions waiting on another session (not 0, not itself)."""
    b = F.col("blocking_session_id")
    return snapshots.select(
        *SNAPSHOT_KEY, "session_id",
        F.when(b.isNotNull() & (b != 0) & (b != F.col("session_id")), b).alias("blocker_id"),
    )


def _blocked_counts(parent: np.ndarray) -> np.ndarray:
    """Blocked count of every node of a forest of wait graphs where each node waits on at most one (-1: none).

    A node X blocks every node whose chain of waits reaches X. Off a cycle that is X's subtree
    in the reversed forest; on a cycle it is the whole component hanging on the cycle. All nodes
    jump along their chains at once, each time twice as far, so a chain of any length takes about
    log2(length) steps over whole arrays.
    """
    n = len(parent)
    # node n stands for the end of a chain
    up = np.append(np.where(parent < 0, n, parent), n)
    # the lowest node within the jump names a cycle once the jump has gone round it
    far, lowest, reach = up, np.minimum(np.arange(n + 1), up), 1
    while reach < n and (far < n).any():
        lowest = np.minimum(lowest, lowest[far])
        far, reach = far[far], 2 * reach
    # jumps of n or more end on a cycle, and every node of a cycle is the end of one
    on_cycle = np.zeros(n + 1, dtype=bool)
    on_cycle[far] = True
    on_cycle[n] = False
    # without the links of the cycles, trees are left
    size, jump = np.ones(n + 1, dtype=np.int64), np.where(on_cycle, n, up)
    while (jump < n).any():
        open_ = jump < n
        size = size + np.bincount(jump[open_], weights=size[open_], minlength=n + 1).astype(np.int64)
        jump = jump[jump]
    whole = np.bincount(lowest[on_cycle], weights=size[on_cycle], minlength=n + 1).astype(np.int64)
    return np.where(on_cycle, whole[lowest], size)[:n] - 1


def _rank_snapshots(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rank the blockers of every snapshot in a frame holding whole snapshots.

    All snapshots are solved as one forest whose nodes are (snapshot, session) pairs, so no
    edge crosses snapshots and the work is linear in the rows.
    """
    cols = ["server_id", "snapshot_ts", "session_id", "blocked_count", "is_head", "rank"]
    if pdf.empty:
        return pd.DataFrame(columns=cols)
    snap = pdf.groupby(["server_id", "snapshot_ts"], sort=False).ngroup().to_numpy().astype(np.int64)
    sessions = pdf["session_id"].to_numpy(dtype=np.int64)
    has_link = pdf["blocker_id"].notna().to_numpy()
    linked_to = pdf["blocker_id"].to_numpy(dtype="float64")[has_link].astype(np.int64)
    node_snap = np.concatenate([snap, snap[has_link]])
    node_sess = np.concatenate([sessions, linked_to])
    width = np.int64(1) << 32
    codes, uniques = pd.factorize(node_snap * width + (node_sess + (1 << 31)))
    n = len(uniques)
    parent = np.full(n, -1, dtype=np.int64)
    m = len(sessions)
    parent[codes[:m][has_link]] = codes[m:]
    blocked = _blocked_counts(parent)
    keep = np.nonzero(blocked >= 1)[0]
    u = np.asarray(uniques, dtype=np.int64)
    u_snap = u // width
    u_sess = (u % width) - (1 << 31)
    first = pd.Series(np.arange(len(snap))).groupby(snap).first()
    out = pd.DataFrame({
        "snap": u_snap[keep],
        "session_id": u_sess[keep].astype("int32"),
        "blocked_count": blocked[keep].astype("int64"),
        "is_head": parent[keep] == -1,
    })
    out = out.sort_values(["snap", "blocked_count", "session_id"], ascending=[True, False, True], kind="stable")
    out["rank"] = (out.groupby("snap").cumcount() + 1).astype("int32")
    rows = first.loc[out["snap"].to_numpy()].to_numpy()
    out["server_id"] = pdf["server_id"].to_numpy()[rows]
    out["snapshot_ts"] = pdf["snapshot_ts"].to_numpy()[rows]
    return out[cols]


def _rank_partition(batches):
    """Rank snapshots over a partition sorted by snapshot; a snapshot cut by a batch edge is carried."""
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = (pdf["server_id"] == pdf["server_id"].iloc[-1]) & (pdf["snapshot_ts"] == pdf["snapshot_ts"].iloc[-1])
        carry = pdf[last]
        done = pdf[~last]
        if len(done):
            yield _rank_snapshots(done.reset_index(drop=True))
    if carry is not None and len(carry):
        yield _rank_snapshots(carry.reset_index(drop=True))


def block_leaders(snapshots: DataFrame) -> DataFrame:
    """Per snapshot, every session blocking others directly or through chains, ranked.

    Rows are hash-partitioned by snapshot and sorted, then each partition is solved in pandas
    batch by batch, many snapshots per call. A snapshot never spans partitions, and its size is
    bounded by the sessions a server admits, however many snapshots a server has. Snapshots
    with no wait link are dropped first.
    """
    from fleetlens.session import ship_package

    ship_package(snapshots.sparkSession)
    links = wait_links(distinct_sessions(snapshots))
    blocked_snapshots = links.where(F.col("blocker_id").isNotNull()).select(*SNAPSHOT_KEY).distinct()
    graph = links.join(blocked_snapshots, SNAPSHOT_KEY, "left_semi")
    graph = graph.repartition(*SNAPSHOT_KEY).sortWithinPartitions(*SNAPSHOT_KEY)
    return graph.mapInPandas(_rank_partition, BLOCKERS_SCHEMA)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rows of each server's latest snapshot."""
    latest = snapshots.groupBy(F.col("server_id").alias("__s")).agg(F.max("snapshot_ts").alias("__t"))
    return snapshots.join(
        latest, (snapshots["server_id"] == latest["__s"]) & (snapshots["snapshot_ts"] == latest["__t"]), "left_semi"
    )


def blocking_summary(snapshots: DataFrame) -> DataFrame:
    """Per server's latest snapshot: chain heads, sessions waiting and the largest blocked count."""
    latest = distinct_sessions(latest_snapshots(snapshots))
    leaders = block_leaders(latest).groupBy(F.col("server_id").alias("__s")).agg(
        F.count_if("is_head").alias("heads"), F.max("blocked_count").alias("top")
    )
    waiting = wait_links(latest).groupBy("server_id").agg(F.count("blocker_id").alias("blocked"))
    out = waiting.join(leaders, waiting["server_id"] == leaders["__s"], "left")
    return out.select(
        "server_id",
        F.coalesce(F.col("heads"), F.lit(0)).cast("bigint").alias("heads"),
        F.col("blocked").cast("bigint").alias("blocked"),
        F.coalesce(F.col("top"), F.lit(0)).cast("bigint").alias("top"),
    )


def connections_to_close(snapshots: DataFrame, min_user_session: int = 51) -> DataFrame:
    """User sessions per database in each server's latest snapshot, to close before a replace."""
    latest = latest_snapshots(snapshots).where(F.col("session_id") >= min_user_session)
    return latest.groupBy("server_id", "database_name").agg(
        F.sort_array(F.collect_set("session_id")).alias("sessions")
    ).withColumn("session_count", F.size("sessions").cast("bigint"))


def sessions_per_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows and blocked rows of every snapshot."""
    b = F.col("blocking_session_id")
    return distinct_sessions(snapshots).groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(b.isNotNull() & (b != 0)).alias("blocked")
    )

