"""Probability of a text under a subword vocabulary, summed over all its segmentations."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import tokens
from fleetlens.llm.staging import stage
from fleetlens.session import ship_package

# words whose training counts are sent to every task; the counts of all others are joined
FREQUENT = 500_000
# bytes of words that are segmented at once
CELLS = 1 << 18
# bytes from which a word is scored by itself, position by position
LONG_WORD = 1 << 10
# text whose words are counted together
TEXT_BYTES = 4 << 20
SMOOTHING = 0.1


class Pieces(NamedTuple):
    """A unigram model of pieces, sorted by ``keys`` (hashes of their bytes); ``end`` ends a text.

    All scores are natural logs. A word is written with a space before it, and pieces have no
    space but at their start, so no piece reaches over two words.
    """

    keys: np.ndarray
    scores: np.ndarray
    end: float
    longest: int


def read_vocabulary(path: str | None = None) -> Pieces:
    """Read the pieces of a SentencePiece model; ``path`` defaults to the one in ``TOKENIZER_DIR``.

    Only pieces of lower-case ASCII and other letters are used, as texts are lower-cased, and
    every single byte is a piece too, so any text has a segmentation. The scores of a unigram model
    are log probabilities. Those of a merge vocabulary are whole numbers that count its pieces from
    common to rare; such a piece starts with a probability in proportion to 1 / (place + 10).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found: dict[bytes, float] = {}
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    places = all(model.get_score(i).is_integer() for i in usual)
    for i in usual:
        piece = model.id_to_piece(i).replace("\u2581", " ").encode()
        if b" " not in piece[1:] and not any(65 <= b <= 90 for b in piece):
            found[piece] = 1 / (10 - model.get_score(i)) if places else math.exp(model.get_score(i))
    least = 1e-6 if places else min(found.values())
    for b in range(256):
        found.setdefault(bytes([b]), least)
    sizes = np.array([len(p) for p in found])
    ends = np.cumsum(sizes)
    keys = tokens.hashes(np.frombuffer(b"".join(found), np.uint8), ends - sizes, ends)
    order = np.argsort(keys)
    weights = np.array(list(found.values()))[order]
    return Pieces(keys[order], np.log(weights / weights.sum()), 0.0, int(sizes.max()))


def finder(pieces: Pieces) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function that tells which of many hashes are those of pieces, and of which ones."""
    # the first piece for each value of a hash's upper 20 bits, and how many pieces share one
    upper = (pieces.keys >> np.uint64(44)).astype(np.int64)
    maybe, begin = np.zeros(1 << 20, bool), np.zeros(1 << 20, np.int32)
    maybe[upper] = True
    begin[upper[::-1]] = np.arange(len(upper), dtype=np.int32)[::-1]
    most = int(np.bincount(upper).max())

    def find(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        upper = (h >> np.uint64(44)).view(np.int64)
        hit = np.flatnonzero(maybe[upper])
        wanted, piece = h[hit], begin[upper[hit]]
        for _ in range(most - 1):
            piece = np.minimum(piece + (pieces.keys[piece] < wanted), len(pieces.keys) - 1)
        same = pieces.keys[piece] == wanted
        return hit[same], piece[same]

    return find


def long_word_score(pieces: Pieces, find: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], word: np.ndarray) -> float:
    """Log probability of one word over all its segmentations, in time and memory that follow its length.

    The pieces that end at each byte are looked up for a run of bytes at once; the recursion then
    takes one step per byte and carries only as many values as the longest piece has bytes.
    """
    text = np.concatenate([np.array([0x20], np.uint8), word])
    forward = [0.0]
    for i in range(0, len(text), CELLS // 4):
        stop, low = min(len(text), i + CELLS // 4), max(0, i - pieces.longest + 1)
        sums, down = tokens.running_sums(text[low:stop])
        found = []
        for length in range(1, min(stop, pieces.longest) + 1):
            begin = np.arange(max(i + 1 - length, 0), stop - length + 1) - low
            hit, piece = find(tokens.mix((sums[begin + length] - sums[begin]) * down[begin]))
            found.append(np.stack([begin[hit] + low + length, np.full(len(hit), length), piece]))
        ends, lengths, piece = np.concatenate(found, axis=1)
        order = np.argsort(ends, kind="stable")
        scores, lengths = pieces.scores[piece[order]].tolist(), lengths[order].tolist()
        borders = np.searchsorted(ends[order], np.arange(i + 1, stop + 2)).tolist()
        for a, b in pairwise(borders):
            ways = [forward[-n] + s for n, s in zip(lengths[a:b], scores[a:b], strict=True)]
            best = max(ways)
            forward.append(best + math.log(sum([math.exp(w - best) for w in ways])))
        forward = forward[-pieces.longest :]
    return forward[-1]


def word_scores(pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each word, over all its segmentations, by a forward recursion.

    ``forward[k]`` is the log of the summed probabilities of all ways to write the first ``k``
    bytes; it gathers, for every piece that ends at ``k``, the piece's score plus ``forward`` at its
    start. All words advance together, but for very long ones. With ``times`` a backward recursion
    follows, and the second result is how often each piece is expected in ``times`` copies of the
    words; very long words are then taken as several words of ``LONG_WORD`` bytes.
    """
    find = finder(pieces)
    long = np.flatnonzero(ends - starts > LONG_WORD)
    if len(long):
        scores, expected = np.zeros(len(starts)), np.zeros(len(pieces.keys))
        short = np.flatnonzero(ends - starts <= LONG_WORD)
        if times is None:
            scores[long] = [long_word_score(pieces, find, data[starts[i] : ends[i]]) for i in long]
        else:
            parts = [(i, a) for i in long for a in range(int(starts[i]), int(ends[i]), LONG_WORD)]
            own, begin = np.array(parts, np.int64).T
            some, expected = word_scores(pieces, data, begin, np.minimum(begin + LONG_WORD, ends[own]), times[own])
            scores += np.bincount(own, some, len(starts))
        if len(short):
            scores[short], more = word_scores(pieces, data, starts[short], ends[short], None if times is None else times[short])
            expected = expected + more
        return scores, expected
    scores, expected = np.zeros(len(starts)), np.zeros(len(pieces.keys))
    # words of like length together, the longest first; each is a column with a space on top
    order, i = np.argsort(starts - ends, kind="stable"), 0
    while i < len(order):
        rows = int((ends - starts)[order[i]]) + 1
        block = order[i : i + max(1, CELLS // rows)]
        i += len(block)
        size, column = (ends - starts)[block] + 1, np.arange(len(block))
        text = np.full((rows, len(block)), 0x20, np.uint8)
        for k in range(1, rows):
            text[k] = data[np.minimum(starts[block] + k - 1, len(data) - 1)]
        sums, down = tokens.running_sums(text)
        forward = np.full((rows + 1, len(block)), -np.inf)
        forward[0] = 0.0
        steps = []
        for k in range(1, rows + 1):
            active = int(np.searchsorted(-size, -k, "right"))
            for length in range(1, min(k, pieces.longest) + 1):
                h = tokens.mix((sums[k, :active] - sums[k - length, :active]) * down[k - length])
                hit, piece = find(h)
                if len(hit):
                    forward[k, hit] = np.logaddexp(forward[k, hit], forward[k - length, hit] + pieces.scores[piece])
                    if times is not None:
                        steps.append((k, length, hit, piece))
        total = forward[size, column]
        scores[block] = total
        if times is not None:
            backward = np.full(forward.shape, -np.inf)
            backward[size, column] = 0.0
            for k, length, hit, piece in reversed(steps):
                after = backward[k, hit] + pieces.scores[piece]
                share = np.exp(forward[k - length, hit] + after - total[hit]) * times[block][hit]
                expected += np.bincount(piece, share, len(expected))
                backward[k - length, hit] = np.logaddexp(backward[k - length, hit], after)
    return scores, expected


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """All words of all whole texts, A to Z in lower case: ``h`` (a hash), ``word`` (bytes) and ``n``."""
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tokens.slices(batch, "_text", TEXT_BYTES):
                data, offsets = tokens.flat(part["_text"])
                w = tokens.split(tokens.lower(data), offsets)
                h, first, n = np.unique(tokens.hashes(w.data, w.starts, w.ends), return_index=True, return_counts=True)
                words = tokens.take(w.data, w.starts[first], w.ends[first]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), words, pa.array(n)], ["h", "word", "n"])

    rows = documents.select(F.col(text).alias("_text")).mapInArrow(run, "h long, word binary, n long")
    return stage(rows.groupBy("h", "word").agg(F.sum("n").alias("n")), "words")


def learn(words: DataFrame, texts: int, pieces: Pieces, rounds: int = 2) -> Pieces:
    """Fit the pieces' probabilities to counted words, starting from the vocabulary's own.

    Each round spreads every word over its segmentations by their present probabilities and takes
    the expected number of each piece as its new weight. Words are counted once, however often
    they occur, and only one sum per piece leaves a task.
    """
    for _ in range(rounds):
        def spread(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(pieces.keys))
            for batch in batches:
                data, offsets = tokens.flat(batch["word"])
                sums += word_scores(pieces, data, offsets[:-1], offsets[1:], batch["n"].to_numpy())[1]
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["piece", "n"])

        found = words.select("word", "n").mapInArrow(spread, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        weights = np.full(len(pieces.keys), SMOOTHING)
        weights[found["piece"].to_numpy(np.int64)] += found["n"]
        total = weights.sum() + texts + SMOOTHING
        pieces = pieces._replace(scores=np.log(weights / total), end=float(np.log((texts + SMOOTHING) / total)))
    return pieces


def score_texts(documents: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Score every whole text with a subword model and a word model learned from the chosen rows.

    Returns the key, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens`` (all training tokens), ``base_score`` (log10 probability with every word drawn
    by its smoothed training count) and ``score`` (log10 of the text's probability over all
    segmentations into pieces). A null text is an empty one: it has only its end. Repeated rows are
    scored each. Without training rows the vocabulary's own weights are used.

    Counts of the most frequent words go to every task, at most ``FREQUENT`` of them, and those of
    all other words are joined, so frequent words put no load on the join.
    """
    ship_package(documents.sparkSession)
    chosen = documents.where(learn_from)
    texts = chosen.count()
    words = count_words(chosen, text)
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    total, distinct = size["n"] + texts, size["v"] + (texts > 0)
    pieces = learn(words, texts, read_vocabulary(vocabulary))
    # the lowest count that at most FREQUENT words reach
    levels = words.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().toPandas().sort_values("n", ascending=False)
    levels = levels[levels["count"].cumsum() <= FREQUENT]["n"]
    least = int(levels.min()) if len(levels) else int(1e18)
    often = words.where(F.col("n") >= least).select("h", "n").toPandas().to_numpy(np.int64).reshape(-1, 2)
    known, counts = often[:, 0].copy().view(np.uint64), often[:, 1]
    order = np.argsort(known)
    norm = np.log10(total + SMOOTHING * (distinct + 1))
    sent = documents.sparkSession.sparkContext.broadcast((pieces, known[order], counts[order]))

    x = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = x.schema["_key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text, with its sums over frequent words and the list of its other words."""
        pieces, known, counts = sent.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in tokens.slices(batch, "_text", TEXT_BYTES):
                data, offsets = tokens.flat(part["_text"])
                w = tokens.split(tokens.lower(data), offsets)
                h, first, word = np.unique(tokens.hashes(w.data, w.starts, w.ends), return_index=True, return_inverse=True)
                n, doc = np.diff(w.first), np.repeat(np.arange(part.num_rows), np.diff(w.first))
                own = word_scores(pieces, w.data, w.starts[first], w.ends[first])[0]
                score = np.bincount(doc, own[word], part.num_rows) + float(pieces.end)
                at = np.minimum(np.searchsorted(known, h), max(len(known) - 1, 0))
                found = known[at] == h if len(known) else np.zeros(len(h), bool)
                logs = np.where(found, np.log10((counts[at] if len(known) else 0) + SMOOTHING), 0)
                base = np.bincount(doc, logs[word], part.num_rows).astype(float)
                seen = np.bincount(doc, found[word], part.num_rows).astype(np.int64)
                rare = np.flatnonzero(~found[word])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(rare, w.first), pa.int32()), pa.array(h[word[rare]].view(np.int64))
                )
                ids = np.arange(row, row + part.num_rows)
                row += part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), part["_key"], pa.array(n), pa.array(seen), pa.array(base), pa.array(score / np.log(10)), lists],
                    ["row", "_key", "words", "seen", "base", "score", "rare"],
                )

    rows = stage(x.mapInArrow(run, f"row long, _key {kind}, words long, seen long, base double, score double, rare array<long>"), "scores")
    rare = rows.select("row", F.explode("rare").alias("h")).join(words.where(F.col("n") < least).select("h", "n"), "h", "left")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_base")
    )
    end = np.log10(texts + SMOOTHING)
    return rows.drop("rare").join(rare, "row", "left").select(
        F.col("_key").alias(key),
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("seen") + F.coalesce("rare_seen", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + float(end) - (F.col("words") + 1) * float(norm)).alias("base_score"),
        "score",
    )
