"""Groups of documents that share most of their word shingles, found by SuperMinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import tokens
from fleetlens.llm.components import connected_components
from fleetlens.llm.simhash import star_roots
from fleetlens.llm.staging import stage
from fleetlens.session import ship_package

# A signature has BANDS * BAND_ROWS values. Two sets that have 85% in common agree on all values of
# at least one band in all but one of a million cases, two that have 30% in common in 1 of 120.
BANDS, BAND_ROWS = 36, 7
# shingles whose permutations are held at once
ELEMENTS = 1 << 16
# sets of a block, and bytes; larger groups are compared block by block
BLOCK_SETS, BLOCK_BYTES = 2048, 16 << 20
# candidates that hang together are compared as one group up to this many, and bucket by bucket beyond
GROUP_SETS = 1 << 15
# size of the filter for rows that take part in a comparison: 8 MB
FILTER_BITS = 1 << 26
# elements and rows of a group that are worked on at once
COLUMNS, COMPARED = 2048, 256


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``width`` words; fewer words are one shingle."""
    w = tokens.split(tokens.lower(data), offsets)
    h, words = tokens.hashes(w.data, w.starts, w.ends), np.diff(w.first)
    sizes = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(words)), sizes)
    start = np.arange(len(text)) - (ends - sizes)[text] + w.first[:-1][text]
    used = np.minimum(words, width)[text]
    shingle = used.astype(np.uint64)
    for k in range(width):
        more = shingle * np.uint64(tokens.MULTIPLIER) + h[np.minimum(start + k, max(len(h) - 1, 0))]
        shingle = np.where(k < used, more, shingle)
    shingle = tokens.mix(shingle)
    return [np.unique(shingle[b - n : b]) for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)]


def signatures(sets: list[np.ndarray], size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """SuperMinHash of each set: ``size`` values, of which two sets share about as many as they share elements.

    Every element draws a random permutation of the ``size`` places, step by step. At step ``j`` it
    offers the value ``j`` plus a random fraction to its next place, and a place keeps its least
    offer. Later steps offer more, so a set is finished when all its places hold less than the
    next step: large sets need few steps. Empty sets keep the greatest value everywhere.
    """
    out = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    flat = out.reshape(-1)
    element = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for i in range(0, len(element), ELEMENTS):
        h, own = element[i : i + ELEMENTS], owner[i : i + ELEMENTS]
        places = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.uint16), (len(h), 1))
        open_ = np.arange(len(h))
        for j in range(size):
            draw = tokens.mix(h[open_] + np.uint64((j + 1) * tokens.MULTIPLIER % (1 << 64)))
            other = j + ((draw >> np.uint64(40)) % np.uint64(size - j)).astype(np.int64)
            place = places[open_, other]
            places[open_, other] = places[open_, j]
            offer = np.uint64(j << 40) | (draw & np.uint64((1 << 40) - 1))
            np.minimum.at(flat, own[open_] * size + place, offer)
            low, high = own[0], own[-1] + 1
            unfinished = out[low:high].max(axis=1) >= np.uint64((j + 1) << 40)
            open_ = open_[unfinished[own[open_] - low]]
            if not len(open_):
                break
    return out


def band_hashes(signature: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One hash per band of ``rows`` values, different for each band."""
    parts = signature.reshape(len(signature), -1, rows)
    h = np.tile(np.arange(parts.shape[1], dtype=np.uint64), (len(parts), 1))
    for i in range(rows):
        h = tokens.mix((h + parts[:, :, i]) * np.uint64(tokens.MULTIPLIER))
    return h


def sketch(documents: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Store each whole text's shingle set: ``row`` (unique), ``_key``, ``n``, ``digest``, ``shingles`` and ``bands``.

    Equal sets have equal digests; the digest of an empty set is null.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in tokens.slices(batch, "_text"):
                sets = shingle_sets(*tokens.flat(part["_text"]), width)
                bands = band_hashes(signatures(sets)).view(np.int64)
                blobs = [s.tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + len(sets))),
                        part["_key"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(b) if b else None for b in blobs], pa.binary()),
                        pa.array(blobs, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * bands.shape[1], pa.int32()), pa.array(bands.ravel())),
                    ],
                    ["row", "_key", "n", "digest", "shingles", "bands"],
                )
                row += len(sets)

    x = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = x.schema["_key"].dataType.simpleString()
    return stage(x.mapInArrow(run, f"row long, _key {kind}, n long, digest binary, shingles binary, bands array<long>"), "shingles")


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest row of each set's component, where sets with ``percent`` of their union in common are linked.

    Every pair is compared on whole sets. A set that has too few elements in common with all others
    together cannot be linked and is left out first, and elements that only one set has are not
    needed to count common ones, so near copies of one text need few columns.
    """
    size = np.array([len(s) for s in sets])
    number = np.unique(np.concatenate(sets), return_inverse=True)[1]
    row = np.repeat(np.arange(len(sets)), size)
    left = len(sets) + 1
    while (alive := len(np.unique(row))) < left:
        left = alive
        keep = np.bincount(number)[number] > 1
        number, row = number[keep], row[keep]
        enough = 100 * np.bincount(row, minlength=len(sets)) >= percent * size
        number, row = number[enough[row]], row[enough[row]]
    rows, row = np.unique(row, return_inverse=True)
    column = np.unique(number, return_inverse=True)[1]
    common = np.zeros((len(rows), len(rows)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for i in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [i, i + COLUMNS]))
        has = np.zeros((len(rows), min(COLUMNS, int(column[-1]) + 1 - i)), np.float32)
        has[row[part], column[part] - i] = 1
        common += has @ has.T
    root = np.arange(len(rows))
    for i in range(0, len(rows), COMPARED):
        # the least number of common elements that makes up the share of the union, rounded up
        need = -(-percent * (size[rows[i : i + COMPARED], None] + size[rows]) // (100 + percent))
        a, b = np.nonzero(common[i : i + COMPARED] >= need)
        root = star_roots(len(rows), np.concatenate([a + i, np.arange(len(rows))]), np.concatenate([b, root]))
    out = np.arange(len(sets))
    out[rows] = rows[root]
    return out


def likely_rows(frame: DataFrame, rows: DataFrame) -> DataFrame:
    """Leave out most rows of ``frame`` whose ``row`` is not in ``rows``, so that a join moves few others.

    The rows wanted set bits in a map of ``FILTER_BITS`` bits, which goes to every task and never grows.
    """
    slot = F.pmod(F.xxhash64("row"), F.lit(FILTER_BITS))
    place, byte = F.bitmap_bit_position(slot), F.floor(F.bitmap_bit_position(slot) / 8).cast("int")
    maps = rows.groupBy(F.bitmap_bucket_number(slot).alias("_slots")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    x = frame.join(F.broadcast(maps), F.bitmap_bucket_number(slot) == F.col("_slots"))
    held = F.conv(F.hex(F.substring("_bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    return x.where(held.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) > 0).drop("_slots", "_bits")


def candidate_groups(filed: DataFrame) -> DataFrame:
    """Return ``row`` and ``group``: all rows that share a bucket are in a group together.

    ``filed`` has ``row`` and ``bucket``. Rows that hang together through buckets are one group; where
    that would be more than ``GROUP_SETS`` rows, each of their buckets is one.
    """
    shared = filed.groupBy("bucket").agg(F.min("row").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stage(filed.join(shared.select("bucket", "least"), "bucket"), "buckets")
    parts = connected_components(shared.select(F.col("row").alias("u"), F.col("least").alias("v")))
    large = parts.groupBy("component").count().where(F.col("count") >= GROUP_SETS).select("component")
    whole = parts.join(large, "component", "left_anti").select(F.col("node").alias("row"), F.col("component").alias("group"))
    whole = whole.union(whole.select(F.col("group").alias("row"), "group").distinct())
    return whole.union(shared.join(whole, "row", "left_anti").select("row", F.col("bucket").alias("group")))


def near_links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Compare all sets of each group and return links ``u``, ``v`` between their nodes.

    ``sets`` has ``row``, ``node``, ``n`` and ``shingles``. A group that is too large for one task is dealt
    into blocks, and each pair of blocks is compared in a task of its own.
    """

    def compare(table: pa.Table) -> pa.Table:
        found = similar_sets([np.frombuffer(b.as_py(), np.uint64) for b in table["shingles"]], percent)
        far = np.flatnonzero(found != np.arange(len(found)))
        node = table["node"].combine_chunks()
        return pa.table({"u": node.take(pa.array(far)), "v": node.take(pa.array(found[far]))})

    members = groups.join(sets.select("row", "node", "n"), "row")
    room = F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n") * 8 / BLOCK_BYTES)
    blocks = members.groupBy("group").agg(F.ceil(room).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least(own, o).alias("a"), F.greatest(own, o).alias("b")))
    members = members.join(blocks, "group").select("row", "node", "group", F.explode(pairs).alias("pair"))
    kind = sets.schema["node"].dataType.simpleString()
    units = members.join(sets.select("row", "shingles"), "row").select("group", "pair.a", "pair.b", "node", "shingles")
    return units.groupBy("group", "a", "b").applyInArrow(compare, f"u {kind}, v {kind}")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 85) -> DataFrame:
    """Group documents whose sets of word shingles have at least ``percent`` of their union in common.

    Returns the key, ``n_shingles``, ``component_id`` (the smallest key that links lead to, the document's
    own included) and ``kept`` (whether that is its own). Texts without a word, null ones too, have no
    shingles and are linked with nothing. Null keys come after all others; a group in which every
    key is null has a null ``component_id``, and its documents are kept. Rows that repeat a key stay
    separate rows. An empty table gives an empty result.

    Documents with equal sets are one from the start. Signatures only choose which sets are
    compared: each link is confirmed on the whole sets, and no pair that shares a band is left out.
    """
    x = sketch(documents, key, text, width)
    node = F.min(F.struct(F.col("_key").isNull().alias("unnamed"), F.col("_key").alias("key"), "row"))
    distinct = x.where("digest is not null").groupBy("digest").agg(node.alias("node"), F.first("bands").alias("bands"))
    distinct = stage(distinct.withColumn("row", F.col("node.row")), "sets")
    groups = stage(candidate_groups(distinct.select("row", F.explode("bands").alias("bucket"))), "groups")
    chosen = stage(distinct.select("row", "node").join(groups.select("row").distinct(), "row"), "compared")
    compared = likely_rows(x.select("row", "n", "shingles"), chosen).join(chosen, "row")
    parts = connected_components(near_links(compared, groups, percent))
    named = distinct.join(parts, "node", "left").select("digest", F.coalesce("component", "node")["key"].alias("component_id"), F.lit(True).alias("known"))
    out = x.select("_key", "n", "digest").join(named, "digest", "left")
    part = F.when(F.col("known"), F.col("component_id")).otherwise(F.col("_key"))
    return out.select(F.col("_key").alias(key), F.col("n").alias("n_shingles"), part.alias("component_id"), F.col("_key").eqNullSafe(part).alias("kept"))
