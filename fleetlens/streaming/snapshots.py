"""Session counts of each server's snapshots, kept as streaming state next to the snapshots around them."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, IntegerType, StructType, TimestampNTZType

DELTA_SCHEMA = "server_id bigint, snapshot_ts timestamp_ntz, sessions bigint, previous_sessions bigint, delta bigint"


class SnapshotDeltas(StatefulProcessor):
    """Compare the number of sessions in each snapshot of a server with that in the snapshot before it.

    The state of a server is a chain of its snapshots in order of time: each has its session ids, the
    snapshot before it and the one after it, and ``newest`` is the chain's end. A new snapshot is
    looked for from there, so a batch touches only the snapshots it has rows of and their
    neighbours, however long the history is; one that comes late costs a step per snapshot it is
    late by. Every snapshot that changed is put out again, and so is the one after it.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        ts = StructType().add("ts", TimestampNTZType())
        links = StructType().add("sessions", ArrayType(IntegerType())).add("earlier", TimestampNTZType()).add("later", TimestampNTZType())
        self.snapshots = handle.getMapState("snapshots", ts, links)
        self.newest = handle.getValueState("newest", ts)

    def _get(self, ts: dt.datetime) -> list[Any]:
        sessions, earlier, later = self.snapshots.getValue((ts,))
        return [list(sessions), earlier, later]

    def _insert(self, ts: dt.datetime) -> list[Any]:
        """Put an empty snapshot between those before and after ``ts``."""
        earlier = self.newest.get()[0] if self.newest.exists() else None
        later = None
        while earlier is not None and earlier > ts:
            later, earlier = earlier, self._get(earlier)[1]
        if later is None:
            self.newest.update((ts,))
        for at, side in ((earlier, 2), (later, 1)):
            if at is not None:
                near = self._get(at)
                near[side] = ts
                self.snapshots.updateValue((at,), tuple(near))
        return [[], earlier, later]

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        found: dict[dt.datetime, set[int]] = defaultdict(set)
        for row in rows:
            found[row["snapshot_ts"]].add(row["session_id"])
        changed = set()
        for ts in sorted(found):
            snapshot = self._get(ts) if self.snapshots.containsKey((ts,)) else self._insert(ts)
            more = found[ts].difference(snapshot[0])
            if more:
                snapshot[0] += sorted(more)
                self.snapshots.updateValue((ts,), tuple(snapshot))
                changed.add(ts)
        # a snapshot put in later may have changed the neighbours of one before it, so all are read now
        changed |= {later for ts in changed if (later := self._get(ts)[2]) is not None}
        for ts in sorted(changed):
            sessions, earlier, _ = self._get(ts)
            before = None if earlier is None else len(self._get(earlier)[0])
            yield Row(server_id=key[0], snapshot_ts=ts, sessions=len(sessions), previous_sessions=before, delta=None if before is None else len(sessions) - before)

    def close(self) -> None:
        pass
