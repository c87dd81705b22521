"""Retained log blocks of each run, kept as streaming state while lines arrive in any order."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from heapq import merge
from typing import Any

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, LongType, StringType, StructType, TimestampNTZType

LINES_SCHEMA = "run_id bigint, seq bigint, ts timestamp_ntz, level string, message string, is_retain boolean, is_flush boolean"
BLOCKS_SCHEMA = "run_id bigint, start_seq bigint, end_seq bigint, line_count bigint, text string, flush_ts timestamp_ntz, complete boolean"
# line numbers per stored page
PAGE = 128


def _struct(schema: str) -> str:
    return "struct<" + ", ".join(c.replace(" ", ": ", 1) for c in schema.split(", ") if not c.startswith("run_id")) + ">"


OUTPUT_SCHEMA = f"run_id bigint, line {_struct(LINES_SCHEMA)}, block {_struct(BLOCKS_SCHEMA)}"


def _spans(openers: list[int], flushes: list[int]) -> dict[int, int | None]:
    """The first line of every block with its flush; a block that is still open has none."""
    spans: dict[int, int | None] = {}
    start = None
    for seq, flush in merge(((s, False) for s in openers), ((s, True) for s in flushes)):
        if flush and start is not None:
            spans[start], start = seq, None
        elif not flush and start is None:
            start = seq
    if start is not None:
        spans[start] = None
    return spans


class RetainedBlocks(StatefulProcessor):
    """Put out every line of a run once, and the blocks that new lines change.

    The state of a run has the numbers of its marker lines, which say where blocks begin and end, and
    its lines in pages of consecutive numbers. A batch opens the pages that its lines belong to
    and those of the blocks they change; other lines are not read again. A late marker
    may move a block's start, join blocks or split them; a block that is gone is put out with no ``end_seq``.

    Input rows have the columns of a line and ``text``, the line's part of a block, NULL if it adds none.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        numbers = ArrayType(LongType())
        line = StructType().add("seq", LongType()).add("ts", TimestampNTZType()).add("text", StringType())
        self.index = handle.getValueState("index", StructType().add("openers", numbers).add("flushes", numbers).add("pages", numbers))
        self.pages = handle.getMapState("pages", StructType().add("page", LongType()), StructType().add("lines", ArrayType(line)))

    def _block(self, start: int, flush: int | None, pages: list[int]) -> Row:
        lines: list[Any] = []
        last = pages[-1] if flush is None else flush // PAGE
        for page in pages[bisect_left(pages, start // PAGE) : bisect_right(pages, last)]:
            lines += [x for x in self.pages.getValue((page,))[0] if x[0] >= start and (flush is None or x[0] <= flush)]
        texts = [x[2] for x in lines if x[2] is not None]
        return Row(start_seq=start, end_seq=lines[-1][0], line_count=len(texts), text="\n".join(texts),
                   flush_ts=None if flush is None else lines[-1][1], complete=flush is not None)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        openers, flushes, pages = map(list, self.index.get()) if self.index.exists() else ([], [], [])
        before, known = _spans(openers, flushes), set(pages)
        arrived: dict[int, dict[int, Row]] = defaultdict(dict)
        for row in rows:
            arrived[row["seq"] // PAGE][row["seq"]] = row
        new: list[int] = []
        for page, found in sorted(arrived.items()):
            lines = list(self.pages.getValue((page,))[0]) if page in known else []
            for seq in found.keys() & {x[0] for x in lines}:
                del found[seq]
            if not found:
                continue
            lines += [(r["seq"], r["ts"], r["text"]) for r in found.values()]
            self.pages.updateValue((page,), (sorted((tuple(x) for x in lines), key=lambda x: x[0]),))
            known.add(page)
            for seq, r in sorted(found.items()):
                new.append(seq)
                if r["is_flush"]:
                    flushes.append(seq)
                elif r["is_retain"]:
                    openers.append(seq)
                line = Row(seq=seq, ts=r["ts"], level=r["level"], message=r["message"], is_retain=r["is_retain"], is_flush=r["is_flush"])
                yield Row(run_id=key[0], line=line, block=None)
        if not new:
            return
        openers, flushes, pages = sorted(openers), sorted(flushes), sorted(known)
        self.index.update((openers, flushes, pages))
        after = _spans(openers, flushes)
        for start in before.keys() - after.keys():
            gone = Row(start_seq=start, end_seq=None, line_count=None, text=None, flush_ts=None, complete=None)
            yield Row(run_id=key[0], line=None, block=gone)
        for start, flush in after.items():
            at = bisect_left(new, start)
            touched = at < len(new) and (flush is None or new[at] <= flush)
            if touched or start not in before or before[start] != flush:
                yield Row(run_id=key[0], line=None, block=self._block(start, flush, pages))

    def close(self) -> None:
        pass
