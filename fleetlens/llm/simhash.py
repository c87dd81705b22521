"""SimHash fingerprints of texts and the groups of texts whose fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import tokens
from fleetlens.llm.components import connected_components
from fleetlens.llm.staging import stage
from fleetlens.session import ship_package

# bits added from one level of the index to the next, and node pairs compared at once
LEVEL_BITS = 6
PAIRS = 1 << 20
# fingerprints that one block value may have on average before more blocks are used
CROWDED = 1 << 10


def fingerprint_texts(data: np.ndarray, offsets: np.ndarray, width: int = 3, seed: int = 42) -> np.ndarray:
    """SimHash of each text: a bit is set if it is set in over half the XXH64 of the word shingles."""
    w = tokens.split(tokens.lower(data), offsets)
    sizes = w.ends - w.starts
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    # the words again, each followed by one space
    spaced = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
    spaced[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = w.data[tokens.SPACED[w.data]]
    words = np.diff(w.first)
    shingles = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    total = np.cumsum(shingles)
    text = np.repeat(np.arange(len(words)), shingles)
    first = np.arange(len(text)) - (total - shingles)[text] + w.first[:-1][text]
    last = np.minimum(first + width, w.first[1:][text]) - 1
    raw, counts = spaced.tobytes(), np.zeros((len(words), 64), np.int64)
    for i in range(0, len(text), PAIRS // 4):
        part = slice(i, i + PAIRS // 4)
        h = np.fromiter(
            (xxhash.xxh64_intdigest(raw[a:b], seed) for a, b in zip(starts[first[part]].tolist(), ends[last[part]].tolist(), strict=True)),
            np.uint64,
        )
        bits = np.unpackbits(h.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = text[part]
        runs = np.flatnonzero(np.diff(own, prepend=-1))
        counts[own[runs]] += np.add.reduceat(bits, runs, axis=0, dtype=np.int64)
    return np.packbits(counts * 2 > shingles[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, seed: int = 42) -> DataFrame:
    """Return the key and ``fingerprint`` (a long with the 64 bits) of every whole text; a null has no words."""
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tokens.slices(batch, "_text"):
                prints = fingerprint_texts(*tokens.flat(part["_text"]), width, seed)
                yield pa.RecordBatch.from_arrays([part["_key"], pa.array(prints.view(np.int64))], ["_key", "fingerprint"])

    x = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = x.schema["_key"].dataType.simpleString()
    return stage(x.mapInArrow(run, f"_key {kind}, fingerprint long"), "simhash").withColumnRenamed("_key", key)


def gray_rank(v: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the Gray sequence, in which neighbours differ in one bit."""
    r = v.copy()
    for s in (1, 2, 4, 8, 16, 32):
        r ^= r >> np.uint64(s)
    return r


def _gather(v: np.ndarray, edges: list[int], chosen: tuple[int, ...]) -> np.ndarray:
    """Move the chosen blocks of bits to the front, the others behind them."""
    out = np.zeros_like(v)
    for b in [*chosen, *[b for b in range(len(edges) - 1) if b not in chosen]]:
        size = edges[b + 1] - edges[b]
        mask = np.uint64((1 << size) - 1)
        out = (out << np.uint64(size)) | ((v >> np.uint64(edges[b])) & mask)
    return out


def star_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to n - 1 with links a-b, the smallest row of each one's component."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given sizes, the run of each item and its number in the run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def index_links(rank: np.ndarray, shared: int, distance: int) -> np.ndarray:
    """Link values that share their first ``shared`` bits and differ in at most ``distance``.

    ``rank`` is sorted and unique. Values with a common start are neighbours in Gray order. A node
    of the index stands for such a run; it holds the bits that all its values share (a mask and a
    pattern) and its children are the runs with a longer common start. Pairs of nodes are compared
    from the top: the differences between shared bits alone can exceed the distance, then no
    value below can match and the pair is dropped; if even all open bits together cannot exceed it,
    all values below match and are linked at once. Only the other pairs go on to their children.
    Returns the smallest row of each row's component.
    """
    value = rank ^ (rank >> np.uint64(1))
    levels = []
    for bits in [*range(shared, 64, LEVEL_BITS), 64]:
        head = rank >> np.uint64(64 - bits) if bits else np.zeros_like(rank)
        first = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1]]))
        levels.append((first, np.bitwise_and.reduceat(value, first), np.bitwise_or.reduceat(value, first)))
    top = len(levels[0][0])
    root = np.arange(len(rank))
    # two kinds of work: pairs of nodes, and nodes with themselves; the deepest go first
    todo = [(0, np.arange(top), np.arange(top))]
    while todo:
        level, a, b = todo.pop()
        if len(a) > PAIRS:
            todo += [(level, a[PAIRS:], b[PAIRS:])]
            a, b = a[:PAIRS], b[:PAIRS]
        first, every, some = levels[level]
        size = np.diff(first, append=len(rank))
        # drop pairs whose values are in one component already
        alone = (a == b) & (size[a] == 1)
        tied = (a != b) & (size[a] == 1) & (size[b] == 1) & (root[first[a]] == root[first[b]])
        a, b = a[~(alone | tied)], b[~(alone | tied)]
        open_ = (every[a] ^ some[a]) | (every[b] ^ some[b])
        differ = every[a] ^ every[b]
        least, most = np.bitwise_count(differ & ~open_), np.bitwise_count(differ | open_)
        whole = most <= distance
        left, right = first[a[whole]], first[b[whole]]
        same = a[whole][left == right]
        run, number = _spread(size[same])
        left = np.concatenate([left, first[same][run]])
        right = np.concatenate([right, first[same][run] + number])
        if len(left):
            stars = star_roots(len(rank), np.concatenate([left, np.arange(len(rank))]), np.concatenate([right, root]))
            root = stars
        deeper = ~whole & (least <= distance)
        a, b = a[deeper], b[deeper]
        if not len(a):
            continue
        below = np.searchsorted(levels[level + 1][0], first)
        children = np.diff(below, append=len(levels[level + 1][0]))
        # children of large pairs are made for a few pairs at a time
        made = np.cumsum(children[a] * children[b])
        for i in range(int(made[-1]) // PAIRS + 1):
            part = slice(*np.searchsorted(made, [i * PAIRS, (i + 1) * PAIRS], "left" if i else "left"))
            pa_, pb = a[part], b[part]
            pair, number = _spread(children[pa_] * children[pb])
            x, y = below[pa_][pair] + number // children[pb][pair], below[pb][pair] + number % children[pb][pair]
            keep = (pa_[pair] != pb[pair]) | (x <= y)
            if keep.any():
                todo.append((level + 1, x[keep], y[keep]))
    return root


def near_links(prints: DataFrame, distance: int = 3, blocks: int | None = None) -> DataFrame:
    """Return links ``u``, ``v`` that join all fingerprints within ``distance`` bits of each other.

    The 64 bits are cut into ``blocks`` blocks. Two fingerprints that differ in at most
    ``distance`` bits agree on all but ``distance`` blocks, so each fingerprint is filed once under
    every choice of the other blocks; equal block values meet in one task, which searches them
    with :func:`index_links`. This finds every pair. Chains of links inside a block value are
    returned as stars, so there are never more links than filed fingerprints.
    More blocks give longer common starts; their number follows the number of fingerprints.
    """
    ship_package(prints.sparkSession)
    distinct = stage(prints.select("fingerprint").where("fingerprint is not null").distinct(), "fingerprints")
    if blocks is None:
        count, blocks = distinct.count(), distance + 1
        while count >> (64 * (blocks - distance) // blocks) > CROWDED:
            blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    choices = list(combinations(range(blocks), blocks - distance))
    shared = [sum(edges[b + 1] - edges[b] for b in c) for c in choices]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch[0].to_numpy().view(np.uint64)
            for i, c in enumerate(choices):
                rank = gray_rank(_gather(v, edges, c))
                start = (rank >> np.uint64(64 - shared[i])).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(v), i, np.int32)), pa.array(start), pa.array((rank ^ np.uint64(1 << 63)).view(np.int64)), batch[0]],
                    ["choice", "start", "rank", "fingerprint"],
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted; runs of whole block values are searched together."""
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            for c in np.unique(rows[0]):
                _, _, rank, prints_ = rows[:, rows[0] == c]
                root = index_links(rank.view(np.uint64) ^ np.uint64(1 << 63), shared[c], distance)
                far = root != np.arange(len(root))
                if far.any():
                    yield pa.RecordBatch.from_arrays([pa.array(prints_[far]), pa.array(prints_[root[far]])], ["u", "v"])

        for batch in batches:
            held.append(np.stack([x.to_numpy().astype(np.int64) for x in batch.columns]))
            if sum(x.shape[1] for x in held) >= PAIRS:
                rows = np.concatenate(held, axis=1)
                last = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
                held = [rows[:, last]]
                yield from links(rows[:, ~last])
        if held:
            yield from links(np.concatenate(held, axis=1))

    filed = distinct.mapInArrow(file, "choice int, start long, rank long, fingerprint long")
    filed = filed.repartition("choice", "start").sortWithinPartitions("choice", "rank")
    return filed.mapInArrow(search, "u long, v long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, distance: int = 3) -> DataFrame:
    """Return the key, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id``
    is the smallest key that links lead to, the document's own included. Texts without a word,
    null ones too, have fingerprint zero and are linked like others. Rows that repeat a key stay
    separate rows. An empty table gives an empty result.
    """
    prints = fingerprints(documents, key, text, width)
    parts = connected_components(near_links(prints, distance))
    # equal fingerprints are one node, whose smallest key is aggregated before the shuffle
    nodes = prints.groupBy("fingerprint").agg(F.min(key).alias("_least"))
    nodes = nodes.join(parts, F.col("fingerprint") == F.col("node"), "left")
    nodes = nodes.select("fingerprint", "_least", F.coalesce("component", "fingerprint").alias("_part"))
    groups = nodes.groupBy("_part").agg(F.min("_least").alias("component_id"))
    known = nodes.join(groups, "_part").select("fingerprint", "component_id")
    return prints.join(known, "fingerprint").select(key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
