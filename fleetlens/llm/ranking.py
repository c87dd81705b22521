"""Ranked search: the documents that fit each query text best, found through frequent-pattern trees."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fleetlens.llm import tokens
from fleetlens.llm.staging import stage
from fleetlens.session import ship_package

# text bytes of queries that are searched for in one pass over the documents
QUERY_BYTES = 8 << 20
# text bytes whose documents share a tree, and documents in a leaf
PART_BYTES = 4 << 20
LEAF = 24
# query words whose greatest counts are held for every node of a tree at once
NODE_TERMS = 1 << 13


class Items(NamedTuple):
    """Query texts: ``terms[first[i] : first[i + 1]]`` are the distinct terms of item ``i``."""

    terms: np.ndarray
    first: np.ndarray


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of several texts, and where each text's begin."""
    data, offsets = tokens.flat(texts)
    w = tokens.split(tokens.lower(data), offsets, tokens.ALPHANUMERIC)
    return tokens.hashes(w.data, w.starts, w.ends), w.first


def distinct_terms(texts: pa.Array) -> Items:
    """The term hashes of each query text, each once and ascending."""
    h, first = text_terms(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return Items(h[new], np.searchsorted(text[new], np.arange(len(texts) + 1)))


def term_vectors(documents: DataFrame, wanted: np.ndarray, key: str, text: str) -> DataFrame:
    """Store how often each document has each of the ``wanted`` terms (sorted hashes).

    One row holds the documents of about 4 MB of text: their ``keys``, ``sizes`` (all terms, with
    repeats) and ``counts`` (wanted terms), then the wanted terms' numbers (``terms``) and how often
    they occur (``times``), document after document. ``known`` counts documents with any term.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tokens.slices(batch, "_text", PART_BYTES):
                h, first = text_terms(part["_text"])
                sizes, step = np.diff(first), max(len(wanted), 1)
                number = np.minimum(np.searchsorted(wanted, h), step - 1)
                keep = wanted[number] == h if len(wanted) else np.zeros(len(h), bool)
                pairs, times = np.unique((np.repeat(np.arange(len(sizes)), sizes) * step + number)[keep], return_counts=True)
                counts = np.bincount(pairs // step, minlength=len(sizes))
                blobs = (sizes.astype(np.int64), counts.astype(np.int32), (pairs % step).astype(np.int32), times.astype(np.int32))
                keys = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part["_key"])
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array([int(np.count_nonzero(sizes))]), pa.array([int(sizes.sum())]), *[pa.array([b.tobytes()], pa.binary()) for b in blobs]],
                    ["keys", "known", "total", "sizes", "counts", "terms", "times"],
                )

    x = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = x.schema["_key"].dataType.simpleString()
    return stage(x.mapInArrow(run, f"keys array<{kind}>, known long, total long, sizes binary, counts binary, terms binary, times binary"), "vectors")


def document_frequencies(vectors: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each of the ``terms`` wanted terms occurs; one sum per term leaves a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(terms, np.int64)
        for batch in batches:
            for blob in batch["terms"]:
                n += np.bincount(np.frombuffer(blob.as_py(), np.int32), minlength=terms)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["term", "n"])

    found = vectors.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(terms, np.int64)
    out[found["term"].to_numpy(np.int64)] = found["n"]
    return out


def gain(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds per unit of its weight: more with each occurrence, up to a limit, and less in long documents."""
    return 1_000_000_000 * times // np.maximum(1000 * times + 20 * length, 1)


class Tree(NamedTuple):
    """A frequent-pattern tree over documents, sorted by their terms from common to rare.

    A node is a run of documents (``begin`` to ``end``) whose term vectors start alike; its children are
    ``child[node] : child[node + 1]`` of the nodes that follow. ``most`` holds, per node and term, the
    greatest count of any document below it and ``least`` the smallest length factor, so no document
    below can score more than these two would.
    """

    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    child: np.ndarray
    most: np.ndarray
    least: np.ndarray


def build_tree(rows: np.ndarray, ranks: np.ndarray, times: np.ndarray, length: np.ndarray, terms: int) -> Tree:
    """Grow the tree of documents given by (row, term rank, count) triples sorted by row and rank.

    Rank 0 is the commonest term. A run of at most ``LEAF`` documents, or of documents with equal
    terms, is a leaf.
    """
    n = len(length)
    first = np.searchsorted(rows, np.arange(n + 1))
    paths = [ranks[first[i] : first[i + 1]].astype(">i4").tobytes() for i in range(n)]
    order = np.array(sorted(range(n), key=paths.__getitem__), np.int64)
    paths = [paths[i] for i in order]
    begin, end, child, depth, i = [0], [n], [], [0], 0
    while i < len(begin):
        child.append(len(begin))
        a, b = begin[i], end[i]
        if b - a > LEAF and paths[a] != paths[b - 1]:
            # skip the terms that all paths below share, then split by the next one
            d = depth[i]
            while paths[a][d : d + 4] == paths[b - 1][d : d + 4]:
                d += 4
            cut = a
            for k in range(a + 1, b + 1):
                if k == b or paths[k][d : d + 4] != paths[cut][d : d + 4]:
                    begin.append(cut)
                    end.append(k)
                    depth.append(d + 4)
                    cut = k
        i += 1
    child.append(len(begin))
    begin, end, child = np.array(begin), np.array(end), np.array(child)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    most, least = np.zeros((len(begin), terms), np.int32), np.empty(len(begin), np.int64)
    leaves = np.flatnonzero(child[1:] == child[:-1])
    leaves = leaves[np.argsort(begin[leaves])]
    np.maximum.at(most, (leaves[np.searchsorted(begin[leaves], place[rows], "right") - 1], ranks), times)
    least[leaves] = np.minimum.reduceat(length[order], begin[leaves])
    for i in range(len(begin) - 1, -1, -1):
        if child[i] < child[i + 1]:
            most[i] = most[child[i] : child[i + 1]].max(axis=0)
            least[i] = least[child[i] : child[i + 1]].min()
    return Tree(order, begin, end, child, most, least)


class Best:
    """The best documents of one item so far: equal scores by ascending key, null keys last."""

    def __init__(self, size: int):
        self.size, self.rows, self.worst = size, [], 0

    def add(self, scores: np.ndarray, keys: list) -> None:
        self.rows += [(-s, k is None, k) for s, k in zip(scores.tolist(), keys, strict=True)]
        self.rows = sorted(self.rows, key=lambda r: r[:2] if r[1] else r)[: self.size]
        if len(self.rows) == self.size:
            self.worst = -self.rows[-1][0]


def search_tree(tree: Tree, items: Items, weights: np.ndarray, rows: tuple, length: np.ndarray, keys: pa.Array, best: list[Best]) -> None:
    """Go down the tree for every item, the most promising child first, and score whole leaves.

    A node is left out if its bound stays below the worst document kept for the item. Items are
    given by term ranks; ``rows`` are the documents' triples.
    """
    if not len(length) or not len(items.terms):
        return
    row, rank, times = rows
    place = np.empty(len(length), np.int64)
    place[tree.order] = np.arange(len(length))
    # what each term adds to each document's score, documents in the order of the tree
    gains = np.zeros((tree.most.shape[1], len(length)), np.int64)
    gains[rank, place[row]] = weights[rank] * gain(times.astype(np.int64), length[row])
    own = np.flatnonzero(np.diff(items.first))
    bounds = weights[items.terms] * gain(tree.most[:, items.terms].astype(np.int64), tree.least[:, None])
    bounds = np.add.reduceat(bounds, items.first[own], axis=1)
    begin, end, child = tree.begin.tolist(), tree.end.tolist(), tree.child.tolist()
    for column, item in enumerate(own.tolist()):
        found, bound = best[item], bounds[:, column].tolist()
        terms = items.terms[items.first[item] : items.first[item + 1]]
        todo = [0]
        while todo:
            node = todo.pop()
            if bound[node] < max(found.worst, 1):
                continue
            below = range(child[node], child[node + 1])
            if below:
                todo += sorted(below, key=bound.__getitem__)
                continue
            scores = gains[terms, begin[node] : end[node]].sum(axis=0)
            good = np.flatnonzero(scores >= max(found.worst, 1))
            if len(good):
                found.add(scores[good], keys.take(pa.array(tree.order[begin[node] + good])).to_pylist())


def _blocks(items: Items) -> list[tuple[int, int]]:
    """Runs of items with at most ``NODE_TERMS`` terms together; one longer item is a run."""
    out, i, n = [], 0, len(items.first) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(items.first, items.first[i] + NODE_TERMS, "right")) - 1)
        out.append((i, j))
        i = j
    return out


def rank_documents(documents: DataFrame, queries: DataFrame, size: int = 50, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Return the ``size`` documents with the highest scores for each query text.

    The result has the item's key, ``rank`` (from 1), the document's key and ``score``. Terms are
    runs of ASCII letters and digits and all characters above ASCII, with A to Z in lower case. A
    query's term counts once, more if few documents have it, and more the oftener a document has
    it for its length. Documents without any term of a query are not ranked for it; equal scores go by
    ascending key. Null texts have no terms. Documents that repeat a key are ranked each, repeated
    queries once. No table is required to have rows.

    Documents are read once to keep only the terms that occur in a query. Each task then grows
    trees over its documents and carries each query's best ones from tree to tree, so at most
    ``size`` rows per query leave a task.
    """
    ship_package(documents.sparkSession)
    queries = queries.where(F.col(item_text).isNotNull()).select(F.col(item_key).alias("_key"), F.col(item_text).alias("_text")).distinct()
    passes = 1 + (queries.agg(F.sum(F.octet_length("_text"))).first()[0] or 0) // QUERY_BYTES
    item_kind, doc_kind, out = queries.schema["_key"].dataType.simpleString(), documents.schema[key].dataType.simpleString(), None
    doc_type = to_arrow_type(documents.schema[key].dataType)
    for i in range(passes):
        own = queries.where(F.pmod(F.xxhash64("_key", "_text"), F.lit(passes)) == i).toArrow()
        items = distinct_terms(own["_text"].combine_chunks())
        wanted = np.unique(items.terms)
        vectors = term_vectors(documents, wanted, key, text)
        n, total = vectors.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
        often = document_frequencies(vectors, len(wanted))
        order = np.argsort(-often, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        weights = np.floor(1000 * np.log((2 * n + 2) / (2 * often[order] + 1))).astype(np.int64)
        items = Items(rank[np.searchsorted(wanted, items.terms)], items.first)
        item_keys = own["_key"].combine_chunks()

        def run(batches: Iterator[pa.RecordBatch], items: Items = items, rank: np.ndarray = rank, weights: np.ndarray = weights,
                n: int = n, total: int = total, item_keys: pa.Array = item_keys) -> Iterator[pa.RecordBatch]:
            best = [Best(size) for _ in range(len(items.first) - 1)]
            for batch in batches:
                for part in range(batch.num_rows):
                    sizes = np.frombuffer(batch["sizes"][part].as_py(), np.int64)
                    counts, terms, times = (np.frombuffer(batch[c][part].as_py(), np.int32) for c in ("counts", "terms", "times"))
                    row, ranks, length = np.repeat(np.arange(len(sizes)), counts), rank[terms], 50 + 50 * sizes * n // max(total, 1)
                    by_rank = np.lexsort((ranks, row))
                    row, ranks, times = row[by_rank], ranks[by_rank], times[by_rank]
                    for a, b in _blocks(items):
                        flat = items.terms[items.first[a] : items.first[b]]
                        used = np.unique(flat)
                        at = np.minimum(np.searchsorted(used, ranks), max(len(used) - 1, 0))
                        keep = used[at] == ranks if len(used) else np.zeros(len(ranks), bool)
                        rows = row[keep], at[keep], times[keep]
                        tree = build_tree(*rows, length, len(used))
                        few = Items(np.searchsorted(used, flat), items.first[a : b + 1] - items.first[a])
                        search_tree(tree, few, weights[used], rows, length, batch["keys"][part].values, best[a:b])
            found = [(i, r[2], -r[0]) for i, b in enumerate(best) for r in b.rows]
            number, keys, scores = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(number, pa.int64()), item_keys.take(pa.array(number, pa.int64())), pa.array(keys, doc_type), pa.array(scores, pa.int64())],
                ["item", "item_key", "doc_key", "score"],
            )

        columns = vectors.select("keys", "sizes", "counts", "terms", "times")
        hits = stage(columns.mapInArrow(run, f"item long, item_key {item_kind}, doc_key {doc_kind}, score long"), "ranked", rows=4)
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_key")))
        hits = hits.withColumn("rank", place).where(F.col("rank") <= size)
        hits = hits.select(F.col("item_key").alias(item_key), F.col("rank").cast("int"), F.col("doc_key").alias(key), "score")
        out = hits if out is None else out.union(hits)
    return out
