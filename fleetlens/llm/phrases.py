"""A positional inverted index of a text corpus, searched for exact phrases and near terms."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import tokens
from fleetlens.llm.staging import stage
from fleetlens.session import ship_package

# text bytes of queries that are sent to every task at once; more queries go in several passes
QUERY_BYTES = 8 << 20
PART_BYTES = 4 << 20
INDEX = "part long, keys {key}, firsts binary, terms binary, counts binary, positions binary"


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the word positions of every whole text, as one row per part of about 4 MB of text.

    Words are runs of ASCII letters and digits and all characters above ASCII, with A to Z in
    lower case. A part has its documents' ``keys``, the number of their first word (``firsts``, int64),
    and an inverted list per term: sorted hashes of the ``terms`` (uint64), their ``counts``
    and all ``positions`` (int32), term after term, ascending. Parts follow the documents, so a
    frequent word is spread over all parts and building the index moves no rows between tasks.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in tokens.slices(batch, "_text", PART_BYTES):
                data, offsets = tokens.flat(part["_text"])
                w = tokens.split(tokens.lower(data), offsets, tokens.ALPHANUMERIC)
                h = tokens.hashes(w.data, w.starts, w.ends)
                order = np.argsort(h, kind="stable")
                new = np.flatnonzero(np.concatenate([[True], h[order][1:] != h[order][:-1]])) if len(h) else order
                blobs = (w.first, h[order][new], np.diff(new, append=len(h)).astype(np.int32), order.astype(np.int32))
                keys = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part["_key"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), keys, *[pa.array([b.tobytes()], pa.binary()) for b in blobs]],
                    ["part", "keys", "firsts", "terms", "counts", "positions"],
                )
                number += 1

    x = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = f"array<{x.schema['_key'].dataType.simpleString()}>"
    return stage(x.mapInArrow(run, INDEX.format(key=kind)), "positions")


class Queries(NamedTuple):
    """Word windows: ``terms[i, :sizes[i]]`` are the word hashes of window ``i`` of item ``items[i]``."""

    items: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray


def cut_windows(texts: pa.Array, size: int) -> Queries:
    """All runs of ``size`` words of each text; a shorter text that has words is one window."""
    data, offsets = tokens.flat(texts)
    w = tokens.split(tokens.lower(data), offsets, tokens.ALPHANUMERIC)
    h = tokens.hashes(w.data, w.starts, w.ends)
    words = np.diff(w.first)
    windows = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    item = np.repeat(np.arange(len(words)), windows)
    start = w.first[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = np.minimum(start[:, None] + np.arange(size), max(len(h) - 1, 0))
    return Queries(item, np.minimum(words[item], size), h[at] if len(h) else np.zeros((0, size), np.uint64))


class Part(NamedTuple):
    """One row of the index, unpacked."""

    firsts: np.ndarray
    terms: np.ndarray
    begins: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Part:
        counts = np.frombuffer(row["counts"], np.int32).astype(np.int64)
        begins = np.concatenate([[0], np.cumsum(counts)])
        return cls(np.frombuffer(row["firsts"], np.int64), np.frombuffer(row["terms"], np.uint64), begins, np.frombuffer(row["positions"], np.int32))

    def look_up(self, q: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows whose terms all occur here, their terms' numbers, and the terms from rarest to commonest."""
        if not len(self.terms) or not len(q.items):
            return np.zeros(0, np.int64), np.zeros((0, q.terms.shape[1]), np.int64), np.zeros((0, q.terms.shape[1]), np.int64)
        used = np.arange(q.terms.shape[1]) < q.sizes[:, None]
        number = np.minimum(np.searchsorted(self.terms, q.terms), len(self.terms) - 1)
        known = np.flatnonzero(((self.terms[number] == q.terms) | ~used).all(axis=1))
        number = number[known]
        often = np.where(used[known], np.diff(self.begins)[number], np.iinfo(np.int64).max)
        return known, number, np.argsort(often, axis=1, kind="stable")

    def occurrences(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each term number, its position list; all lists in a row with the index of their term."""
        sizes = self.begins[number + 1] - self.begins[number]
        run = np.repeat(np.arange(len(number)), sizes)
        return run, self.positions[np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.begins[number][run]].astype(np.int64)

    def phrases(self, q: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that occur word for word: (window, first word, word after the last).

        Each window starts from the list of its rarest term, moved back by the term's offset, and
        keeps the starts that are also in the moved lists of its other terms, rarest first. A table
        from position to term answers whether a position is in a term's list.
        """
        known, number, order = self.look_up(q)
        at = np.empty(len(self.positions), np.int64)
        at[self.positions] = np.repeat(np.arange(len(self.terms)), np.diff(self.begins))
        rows = np.arange(len(known))
        run, place = self.occurrences(number[rows, order[:, 0]]) if len(known) else (rows, rows)
        start, size = place - order[run, 0], q.sizes[known][run]
        text = np.searchsorted(self.firsts, start, "right") - 1
        keep = (start >= 0) & (start + size <= self.firsts[np.minimum(text + 1, len(self.firsts) - 1)])
        run, start, size = run[keep], start[keep], size[keep]
        for k in range(1, q.terms.shape[1]):
            offset = order[run, k]
            keep = (offset >= size) | (at[np.minimum(start + offset, len(at) - 1)] == number[run, offset])
            run, start, size = run[keep], start[keep], size[keep]
        return known[run], start, start + size

    def near(self, q: Queries, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows whose terms all occur, in any order, within ``reach`` words of their rarest term."""
        known, number, order = self.look_up(q)
        if not len(known):
            return known, known, known
        run, place = self.occurrences(number[np.arange(len(known)), order[:, 0]])
        text = np.searchsorted(self.firsts, place, "right") - 1
        low, high = np.maximum(self.firsts[text], place - reach), np.minimum(self.firsts[text + 1], place + reach + 1)
        first, last = place.copy(), place.copy()
        # each list is ascending, so list number times length plus position is ascending over all
        step = np.int64(len(self.positions) + 1)
        ranked = np.repeat(np.arange(len(self.terms)), np.diff(self.begins)) * step + self.positions
        for k in range(1, q.terms.shape[1]):
            term = number[run, order[run, k]]
            # the occurrence nearest to the rarest term, on either side
            i = np.searchsorted(ranked, term * step + place)
            found = np.full(len(run), -1)
            for j in (i - 1, i):
                inside = (j >= self.begins[term]) & (j < self.begins[term + 1])
                p = np.where(inside, self.positions[np.clip(j, 0, len(self.positions) - 1)], -1)
                better = (p >= low) & (p < high) & ((found < 0) | (np.abs(p - place) < np.abs(found - place)))
                found = np.where(better, p, found)
            unused = order[run, k] >= q.sizes[known][run]
            keep = unused | (found >= 0)
            first, last = np.where(unused, first, np.minimum(first, found)), np.where(unused, last, np.maximum(last, found))
            run, place, low, high, first, last = (x[keep] for x in (run, place, low, high, first, last))
        return known[run], first, last + 1


def search(index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", size: int = 10, reach: int | None = None) -> DataFrame:
    """Find the word windows of ``items`` in an index.

    Returns ``part`` and ``document`` (its number in the part), ``item`` (the item's key) and the
    words ``start`` to ``end`` (not included, from 0 in the document), with overlapping finds of
    one item joined. Without ``reach`` a window must occur word for word; with it, all its words
    must occur within that many words of its rarest one, in any order. Items without words, null
    texts among them, match nothing; repeated items count once. The items' total size decides in
    how many passes they are sent, so no more than about ``QUERY_BYTES`` go to a task at once.
    """
    ship_package(index.sparkSession)
    items = items.where(F.col(text).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text")).distinct()
    passes = 1 + (items.agg(F.sum(F.octet_length("_text"))).first()[0] or 0) // QUERY_BYTES
    kind, found = items.schema["_key"].dataType, None
    for i in range(passes):
        own = items.where(F.pmod(F.xxhash64("_key", "_text"), F.lit(passes)) == i).toArrow()
        keys, queries = own["_key"].combine_chunks(), cut_windows(own["_text"].combine_chunks(), size)

        def run(batches: Iterator[pa.RecordBatch], keys: pa.Array = keys, queries: Queries = queries) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    part = Part.of(row)
                    window, start, end = part.phrases(queries) if reach is None else part.near(queries, reach)
                    doc = np.searchsorted(part.firsts, start, "right") - 1
                    item = queries.items[window]
                    # join overlapping finds: they are sorted by document, item and start
                    order = np.lexsort((start, item, doc))
                    doc, item, start, end = doc[order], item[order], start[order], end[order]
                    group = np.cumsum((np.diff(doc, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0)) * (int(part.firsts[-1]) + 1)
                    reached = np.maximum.accumulate(group + end) if len(end) else end
                    new = np.flatnonzero(np.concatenate([[True], (group + start)[1:] > reached[:-1]])) if len(end) else end
                    stop = np.maximum.reduceat(end, new) if len(end) else end
                    first = part.firsts[doc[new]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(new), row["part"])), pa.array(doc[new]), keys.take(pa.array(item[new])), pa.array(start[new] - first), pa.array(stop - first)],
                        ["part", "document", "item", "start", "end"],
                    )

        own_index = index.select("part", "firsts", "terms", "counts", "positions")
        hits = own_index.mapInArrow(run, f"part long, document long, item {kind.simpleString()}, start long, end long")
        # a row of the index holds the words of 4 MB of text, so few are sent at once
        hits = stage(hits, "phrases", rows=4)
        found = hits if found is None else found.union(hits)
    return found


def overlap_report(index: DataFrame, found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per indexed document: its words, the words inside any find, and the items found.

    Returns ``key``, ``n_words``, ``n_hit`` and ``items`` (sorted strings, empty if none). A word
    inside several finds counts once.
    """

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys, firsts in zip(*batch.columns, strict=True):
                words = np.diff(np.frombuffer(firsts.as_py(), np.int64))
                parts = np.full(len(words), part.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.arange(len(words))), keys.values, pa.array(words)], ["part", "document", "key", "n_words"])

    kind = index.schema["keys"].dataType.elementType.simpleString()
    docs = index.select("part", "keys", "firsts").mapInArrow(sizes, f"part long, document long, key {kind}, n_words long")
    earlier = Window.partitionBy("part", "document").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("start"), F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hits = found.withColumn("_new", F.greatest(F.lit(0), F.col("end") - covered)).groupBy("part", "document")
    hits = hits.agg(F.sum("_new").alias("n_hit"), F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    return docs.join(hits, ["part", "document"], "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
