"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes, and how often they meet."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fleetlens.llm import tokens
from fleetlens.llm.staging import stage
from fleetlens.session import ship_package

# how the byte-level vocabulary splits a text before it merges bytes
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# white space above ASCII, as UTF-8 bytes in one number
WIDE_SPACES = [0xC285, 0xC2A0, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]
# token ends that a piece of the merge has, and bytes that are encoded at once
PIECE = 1 << 16
CHUNK_BYTES = 1 << 20
# id pairs whose counts are sent to every task; those of all others are joined
FREQUENT = 1 << 20
# different pairs that a task holds before it hands their counts over
HELD = 1 << 19
NAMES = ["row", "_key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rare"]
_loaded: dict[tuple[str, str], tuple] = {}


class Tokenizer(NamedTuple):
    """``encode`` turns a text that begins with a space into ids; ``size[id]`` bytes of ``data`` from ``start[id]`` are a token's own."""

    encode: Callable[[str], np.ndarray]
    data: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, encode: Callable[[str], np.ndarray], pieces: list[bytes]) -> Tokenizer:
        size = np.array([len(p) for p in pieces])
        return cls(encode, np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(size) - size, size)


def byte_tokenizer(path: str) -> Tokenizer:
    """Read a byte-level vocabulary from a file of ranks; a text is encoded as it is."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    model = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return Tokenizer.of(lambda text: np.array(model.encode_ordinary(text), np.int64), pieces)


def piece_tokenizer(path: str) -> Tokenizer:
    """Read a SentencePiece model that adds a space before a text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        pieces.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    if any(b" " in p.lstrip(b" ") for p in pieces):
        raise ValueError(f"{path} has pieces that reach from one word into the next")
    return Tokenizer.of(lambda text: np.array(model.encode(text[1:]), np.int64), pieces)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, each with a space before it, where their words begin, and each text's first word.

    A word is a run of white space and the run of other characters behind it; white space at the end
    of a text is a word too. No tokenizer joins bytes over the start of such a word, so a text's
    tokens are those of its words. An empty or null text has no word.
    """
    data, offsets = tokens.flat(texts)
    size = np.diff(offsets)
    first = offsets[:-1] + np.cumsum(size > 0) - (size > 0)
    spaced = np.full(len(data) + np.count_nonzero(size), 0x20, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.cumsum(size > 0), size)] = data
    space = ~tokens.SPACED[spaced]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    at = np.flatnonzero(begins)
    before = [np.where(at >= k, spaced[at - k], 0).astype(np.int64) for k in (1, 2, 3)]
    wide = np.isin(before[0] + (before[1] << 8), WIDE_SPACES) | np.isin(before[0] + (before[1] << 8) + (before[2] << 16), WIDE_SPACES)
    starts = np.unique(np.concatenate([at[~wide], first[size > 0]]))
    # a text's own first space may follow white space of the text before it
    return spaced, starts, np.searchsorted(starts, np.append(first, len(spaced)))


def encode_words(model: Tokenizer, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all words in a row, how many each word has, and which words come out as other bytes.

    Words are encoded together, as one text that begins with ``" a"``. Words that end in white space
    would run into the next one and are encoded alone, and so are all if the tokens' bytes differ from
    the text's. A word whose own tokens have other bytes gets none.
    """

    def encode(part: list[bytes]) -> tuple[np.ndarray, np.ndarray] | None:
        text = b" a" + b"".join(part)
        ids = model.encode(text.decode())
        size = model.size[ids]
        ends = np.cumsum(size)
        if not len(ids) or ends[-1] != len(text):
            return None
        own = model.data[np.arange(len(text)) + np.repeat(model.start[ids] - ends + size, size)]
        borders = np.cumsum([2, *map(len, part)])
        last = np.searchsorted(ends, borders)
        if not np.array_equal(own, np.frombuffer(text, np.uint8)) or not np.array_equal(ends[last], borders):
            return None
        return ids[last[0] + 1 :], np.diff(last)

    found, counts, bad = [np.zeros(0, np.int64)], np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    sizes = list(accumulate(map(len, words), initial=0))
    i = 0
    while i < len(words):
        j, alone = i + 1, words[i][-1:].isspace()
        while not alone and j < len(words) and sizes[j + 1] - sizes[i] <= CHUNK_BYTES and not words[j][-1:].isspace():
            j += 1
        parts = [(i, j, encode(words[i:j]))]
        if parts[0][2] is None and j > i + 1:
            parts = [(k, k + 1, encode(words[k : k + 1])) for k in range(i, j)]
        for a, b, part in parts:
            if part is None:
                bad[a:b] = True
            else:
                found.append(part[0])
                counts[a:b] = part[1]
        i = j
    return np.concatenate(found), counts, bad


def merge_pieces(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> list[tuple[int, int, int, int]]:
    """Cut the merge of two ascending lists into pieces of ``work`` steps: parts ``(i, i2, j, j2)`` of both.

    The merge is a path over a grid of both lists, and a piece ends where the path crosses every
    ``work``-th diagonal. All crossings are found by binary search at once, so a piece needs no
    other one to start. Equal values stay in one piece.
    """
    total = len(a) + len(b)
    diagonal = np.arange(work, total, work)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        ahead = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    i, j = low, diagonal - low
    if len(i):
        j = j + ((i > 0) & (j < len(b)) & (a[np.maximum(i - 1, 0)] == b[np.minimum(j, len(b) - 1)]))
    cuts = [(0, 0), *zip(i.tolist(), j.tolist(), strict=True), (len(a), len(b))]
    return [(i, i2, j, j2) for (i, j), (i2, j2) in pairwise(cuts)]


def overlaps(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping tokens of two tokenizers, given where their tokens end in the same bytes.

    Returns the numbers of both tokens of each overlap, in order, and whether both tokens end with it.
    Each piece of the merge gives its own overlaps. A group of tokens ends where both end; one that
    is open at the end of a piece goes on in the next.
    """
    found = []
    for i, i2, j, j2 in merge_pieces(a, b, work):
        ends = np.concatenate([a[i:i2], b[j:j2]])
        order = np.argsort(ends, kind="stable")
        ends, from_a = ends[order], order < i2 - i
        new, both = np.ones(len(ends), bool), np.zeros(len(ends), bool)
        new[1:] = ends[1:] != ends[:-1]
        both[:-1] = ~new[1:]
        before = np.cumsum(from_a) - from_a
        found.append((i + before[new], j + (np.arange(len(ends)) - before)[new], both[new]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def load(paths: tuple[str, str]) -> tuple[Tokenizer, Tokenizer]:
    """Both tokenizers, read once per worker."""
    if paths not in _loaded:
        _loaded[paths] = byte_tokenizer(paths[0]), piece_tokenizer(paths[1])
    return _loaded[paths]


def encode_texts(documents: DataFrame, paths: tuple[str, str], key: str, text: str) -> DataFrame:
    """Store the tokens of all texts, as one row per part of about 1 MB of text.

    A part has each of its different words once, with both tokenizers' ids (``a``, ``b``) and their
    number per word, and its texts as lists of word numbers (``word``, with ``words`` per text).
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, part_number = load(paths), TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in tokens.slices(batch, "_text"):
                data, starts, first = split_words(part["_text"])
                ends, raw = np.append(starts[1:], len(data)), data.tobytes()
                _, example, word = np.unique(tokens.hashes(data, starts, ends), return_index=True, return_inverse=True)
                words = [raw[i:j] for i, j in zip(starts[example].tolist(), ends[example].tolist(), strict=True)]
                (a, a_counts, a_bad), (b, b_counts, b_bad) = (encode_words(m, words) for m in models)
                changed = a_bad | b_bad
                a, b = a[np.repeat(~changed, a_counts)], b[np.repeat(~changed, b_counts)]
                a_counts, b_counts = np.where(changed, 0, a_counts), np.where(changed, 0, b_counts)
                # a text with a word that does not come out as it went in has no tokens
                bad = np.concatenate([[0], np.cumsum(changed[word])])[first]
                size = np.where(np.diff(bad) == 0, np.diff(first), 0)
                word = word[np.repeat(np.diff(bad) == 0, np.diff(first))]
                blobs = [x.astype(np.int32) for x in (size, a, b, a_counts, b_counts)] + [word.astype(np.uint16 if len(words) <= 1 << 16 else np.int32)]
                keys = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part["_key"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part_number]), keys, *[pa.array([x.tobytes()], pa.binary()) for x in blobs]],
                    ["row", "keys", "words", "a", "b", "a_counts", "b_counts", "word"],
                )
                part_number += part.num_rows

    x = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = x.schema["_key"].dataType.simpleString()
    blobs = "words binary, a binary, b binary, a_counts binary, b_counts binary, word binary"
    return stage(x.mapInArrow(run, f"row long, keys array<{kind}>, {blobs}"), "tokens")


class Part:
    """A stored part with the overlaps of its words' tokens: ``pair`` (both ids in one number), ``owner`` (the word)
    and ``both`` (whether a group of tokens ends there), with ``first`` and ``second``, the tokens' numbers."""

    def __init__(self, row: dict, models: tuple[Tokenizer, Tokenizer]):
        self.words, self.a, self.b, self.a_counts, self.b_counts = (
            np.frombuffer(row[k], np.int32).astype(np.int64) for k in ("words", "a", "b", "a_counts", "b_counts")
        )
        self.word = np.frombuffer(row["word"], np.uint16 if len(self.a_counts) <= 1 << 16 else np.int32)
        self.first, self.second, self.both = overlaps(np.cumsum(models[0].size[self.a]), np.cumsum(models[1].size[self.b]))
        self.pair = self.a[self.first] * len(models[1].size) + self.b[self.second]
        self.owner = np.repeat(np.arange(len(self.a_counts)), self.a_counts)[self.first]

    def per_text(self, value: np.ndarray) -> np.ndarray:
        """Sum a value of the words over each text."""
        total = np.concatenate([[0], np.cumsum(value.astype(np.int64)[self.word])])
        ends = np.cumsum(self.words)
        return total[ends] - total[ends - self.words]

    def group_texts(self, names: list[bytes]) -> list[bytes]:
        """Each word's groups as ids, such as ``12,7|3;9|4,4;``; ``names`` has every id with ``,``, ``|`` and ``;`` behind it."""
        last_a, last_b = self.first[self.both], self.second[self.both]
        group_a, group_b = np.searchsorted(last_a, np.arange(len(self.a))), np.searchsorted(last_b, np.arange(len(self.b)))
        order = np.empty(len(self.a) + len(self.b), np.int64)
        end_a, end_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        end_a[last_a], end_b[last_b] = 1, 2
        order[np.arange(len(self.a)) + np.concatenate([[0], last_b + 1])[group_a]] = self.a * 3 + end_a
        order[np.arange(len(self.b)) + last_a[group_b] + 1] = self.b * 3 + end_b
        written = [names[i] for i in order.tolist()]
        borders = np.concatenate([[0], np.cumsum(self.a_counts + self.b_counts)]).tolist()
        return [b"".join(written[i:j]) for i, j in pairwise(borders)]


def _add_up(pairs: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    pair, n = np.concatenate(pairs), np.concatenate(times)
    order = np.argsort(pair)
    pair, n = pair[order], n[order]
    new = np.flatnonzero(np.diff(pair, prepend=-1))
    return pair[new], np.add.reduceat(n, new) if len(new) else n


def count_pairs(encoded: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """How often each pair of ids overlaps in all texts: ``pair`` and ``n``. A task adds up its own parts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, pairs, times = load(paths), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

        def give() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(times[0])], ["pair", "n"])
            pairs[:], times[:] = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            return out

        for batch in batches:
            for row in batch.to_pylist():
                part = Part(row, models)
                n = np.bincount(part.word, minlength=len(part.a_counts))[part.owner]
                pairs.append(part.pair[n > 0])
                times.append(n[n > 0])
                if sum(map(len, pairs)) > 2 * HELD:
                    pairs[:], times[:] = zip(_add_up(pairs, times), strict=True)
                    if len(pairs[0]) > HELD:
                        yield give()
        pairs[:], times[:] = zip(_add_up(pairs, times), strict=True)
        yield give()

    rows = encoded.select("words", "a", "b", "a_counts", "b_counts", "word").mapInArrow(run, "pair long, n long")
    return stage(rows.groupBy("pair").agg(F.sum("n").alias("n")), "pairs", rows=4)


def align(documents: DataFrame, first: str | None = None, second: str | None = None, key: str = "doc_id", text: str = "text",
          frequent: int = FREQUENT) -> DataFrame:
    """Align the tokens of two tokenizers in every whole text.

    ``first`` is a file of byte-level ranks and ``second`` a SentencePiece model, by default those in
    ``TOKENIZER_DIR``. Both read the text with a space before it. Returns the key and, per text, the
    number of tokens of each (``n_a``, ``n_b``), of ``n_groups`` (runs of bytes at whose ends tokens of
    both end), of ``n_links`` (overlapping token pairs), how many links are the most frequent one of
    their second id in the corpus (``n_best``), the links' summed corpus counts (``count_sum``), and
    ``groups_sha256``, a digest of all groups written as ids.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros and an empty
    digest. Repeated rows are aligned and counted each. Counts of the most frequent pairs go to every
    task, at most ``frequent`` of them, and those of all others are joined.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = first or os.path.join(folder, "byte_bpe_50k.tiktoken"), second or os.path.join(folder, "piece_bpe_32k.model")
    encoded = encode_texts(documents, paths, key, text)
    pairs = count_pairs(encoded, paths)
    ids = len(load(paths)[1].size)
    # one row per id of the second vocabulary
    top = pairs.groupBy((F.col("pair") % ids).alias("id")).agg(F.max("n").alias("top"))
    best = np.zeros(ids, np.int64)
    found = top.toPandas().to_numpy(np.int64).reshape(-1, 2)
    best[found[:, 0]] = found[:, 1]
    # the lowest count that at most ``frequent`` pairs reach
    levels = pairs.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().toPandas().sort_values("n", ascending=False)
    levels = levels[levels["count"].cumsum() <= frequent]["n"]
    least = int(levels.min()) if len(levels) else int(1e18)
    often = pairs.where(F.col("n") >= least).toPandas().to_numpy(np.int64).reshape(-1, 2)
    often = often[np.argsort(often[:, 0])]
    sent = documents.sparkSession.sparkContext.broadcast((often[:, 0].copy(), often[:, 1].copy(), best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, (known, counts, best) = load(paths), sent.value
        names = [b"%d%c" % (i, c) for i in range(max(len(m.size) for m in models)) for c in b",|;"]
        for batch in batches:
            for row in batch.to_pylist():
                part = Part(row, models)
                words = len(part.a_counts)
                at = np.minimum(np.searchsorted(known, part.pair), max(len(known) - 1, 0))
                hit = known[at] == part.pair if len(known) else np.zeros(len(at), bool)
                n = np.where(hit, counts[at], 0) if len(known) else np.zeros(len(at), np.int64)
                top = hit & (n == best[part.pair % len(best)])
                sums = [part.a_counts, part.b_counts, np.bincount(part.owner[part.both], minlength=words), np.bincount(part.owner, minlength=words)]
                sums += [np.bincount(part.owner[top], minlength=words), np.bincount(part.owner, n, words)]
                texts, ends = part.group_texts(names), np.cumsum(part.words).tolist()
                word = part.word.tolist()
                digests = [sha256(b"".join([texts[w] for w in word[j - i : j]])[:-1]).hexdigest() if i else "" for i, j in zip(part.words.tolist(), ends, strict=True)]
                # every text's links whose counts are not here: those of each of its words in turn
                rare = part.pair[~hit]
                begin = np.searchsorted(part.owner[~hit], np.arange(words + 1))
                size = np.diff(begin)[part.word]
                all_ = np.concatenate([[0], np.cumsum(size)])
                listed = rare[np.arange(all_[-1]) + np.repeat(begin[:-1][part.word] - all_[:-1], size)]
                lists = pa.ListArray.from_arrays(pa.array(all_[np.concatenate([[0], ends]).astype(np.int64)], pa.int32()), pa.array(listed))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(part.words)) + row["row"]), pa.array(row["keys"], key_type), *[pa.array(part.per_text(x)) for x in sums], pa.array(digests), lists],
                    NAMES,
                )

    key_type = to_arrow_type(documents.schema[key].dataType)
    kind = documents.schema[key].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in NAMES[2:8])
    rows = stage(encoded.mapInArrow(run, f"row long, _key {kind}, {longs}, groups_sha256 string, rare array<long>"), "alignment", rows=4)
    others = pairs.where(F.col("n") < least)
    flagged = others.withColumn("id", F.col("pair") % ids).join(top, "id").select("pair", "n", (F.col("n") == F.col("top")).cast("long").alias("is_top"))
    more = rows.select("row", F.explode("rare").alias("pair")).join(flagged, "pair").groupBy("row")
    more = more.agg(F.sum("n").alias("more_count"), F.sum("is_top").alias("more_best"))
    return rows.join(more, "row", "left").select(
        F.col("_key").alias(key), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
