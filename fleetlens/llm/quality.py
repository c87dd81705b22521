"""Importance resampling: keep the documents that read most like a target text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import ngrams, tokens
from fleetlens.llm.staging import in_order, stage, unit_hash
from fleetlens.session import ship_package

NGRAM, BITS = 4, 16
# n-grams in a run, as two to this power: 16 of them span an insult, but no more than a few words
RUN_BITS = 4
# texts are dealt into so many parts, and each part is scored by a model of the target text in the others
FOLDS = 5
# the share of labelled good documents that is to be kept
GOOD_KEPT = 0.995


def _fold(text: str) -> Column:
    """The part a text belongs to; equal texts share one, so no text is scored by a model that has seen a copy."""
    return F.pmod(F.xxhash64(text), F.lit(FOLDS)).alias("_fold")


def log_ratios(documents: DataFrame, target: Column, text: str = "text") -> np.ndarray:
    """Per part and n-gram bucket, the log of the bucket's probability in target text over that in all text.

    Both are models of single n-grams with one added to every count. All whole texts are counted,
    those where ``target`` is true also for the models of all parts but their own. Each task sums
    its own texts first.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # target text of each part, then all text
        sums = np.zeros((FOLDS + 1) << BITS, np.int64)
        for batch in batches:
            for part in tokens.slices(batch, "_text"):
                doc, bucket = ngrams.buckets(*tokens.flat(part["_text"]), NGRAM, BITS)
                sums[FOLDS << BITS :] += np.bincount(bucket, minlength=1 << BITS)
                is_target, fold = (part[c].to_numpy(zero_copy_only=False) for c in ("_target", "_fold"))
                for i in np.unique(fold[is_target]):
                    sums[i << BITS : (i + 1) << BITS] += np.bincount(bucket[(is_target & (fold == i))[doc]], minlength=1 << BITS)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["place", "n"])

    x = documents.select(F.col(text).alias("_text"), F.coalesce(target, F.lit(False)).alias("_target"), _fold(text))
    # at most (FOLDS + 1) * 2 ** BITS rows
    found = x.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((FOLDS + 1) << BITS)
    counts[found["place"].to_numpy(np.int64)] = found["n"].to_numpy(np.float64)
    counts = counts.reshape(FOLDS + 1, -1)
    wanted, raw = counts[:FOLDS].sum(axis=0) - counts[:FOLDS] + 1, counts[FOLDS] + 1
    return np.log(wanted / wanted.sum(axis=1, keepdims=True)) - np.log(raw / raw.sum())


def lowest_runs(doc: np.ndarray, ratios: np.ndarray, texts: int) -> np.ndarray:
    """The lowest sum of any ``2 ** RUN_BITS`` ratios in a row of each text; infinite if it has fewer.

    ``doc`` is the text of every ratio, in order. Each run is summed by itself, so equal texts have equal results.
    """
    runs = ratios
    for i in range(RUN_BITS):
        runs = runs[: -(1 << i)] + runs[1 << i :]
    lowest, inside = np.full(texts, np.inf), np.full(len(doc), np.inf)
    inside[: len(runs)] = np.where(doc[: len(runs)] == doc[len(doc) - len(runs) :], runs, np.inf)
    used, first = np.unique(doc, return_index=True)
    if len(used):
        lowest[used] = np.minimum.reduceat(inside, first)
    return lowest


def importance(documents: DataFrame, ratios: np.ndarray, keep: Sequence[str], text: str = "text") -> DataFrame:
    """Return the columns ``keep`` and ``log_weight``, a log ratio of likelihoods.

    It is that of the whole text or that of its worst short run of n-grams, whichever is lower: a
    few insults weigh as much in a long text as in a short one. It is null for a text without n-grams: null, empty or under four bytes.
    """
    ship_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(ratios)
    x = documents.select(*keep, *([] if text in keep else [text]), _fold(text))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tokens.slices(batch, text):
                doc, bucket = ngrams.buckets(*tokens.flat(part[text]), NGRAM, BITS)
                found = sent.value[part["_fold"].to_numpy()[doc], bucket]
                weight = np.minimum(np.bincount(doc, found, part.num_rows), lowest_runs(doc, found, part.num_rows))
                none = np.bincount(doc, minlength=part.num_rows) == 0
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], pa.array(weight, mask=none)], [*keep, "log_weight"])

    schema = x.select(*keep, F.lit(None).cast("double").alias("log_weight")).schema
    return stage(x.mapInArrow(score, schema), "importance")


def with_draws(scored: DataFrame, key: str = "doc_id", seed: int = 11) -> DataFrame:
    """Add ``draw``: the log weight plus Gumbel noise made from the row's key and the seed."""
    unit = unit_hash(F.col(key), F.lit(seed)) * (1 - 2e-16) + 1e-16
    return scored.withColumn("draw", F.col("log_weight") - F.log(-F.log(unit)))


def resample(scored: DataFrame, share: float, key: str = "doc_id", seed: int = 11) -> DataFrame:
    """Add ``draw`` and ``kept``: a sample without replacement of ``share`` of the rows.

    Gumbel top-k: a row's draw is its log weight plus Gumbel noise made from its key and the seed,
    and the rows with the highest draws are kept. That draws rows one after another with chances
    in proportion to their weights. Rows without a weight are never kept. Equal draws of one key,
    as repeated rows have, stay or go together. The same rows and seed give the same sample.
    """
    noise = F.xxhash64(F.col(key), F.lit(seed + 1))
    x = with_draws(scored, key, seed)
    ranked, total = in_order(x.select("draw", noise.alias("tie")), [F.coalesce(-F.col("draw"), F.lit(float("inf"))), F.col("tie")], "draws")
    last = ranked.where(F.col("_position") == max(0, round(total * share) - 1)).first()
    if last is None or last["draw"] is None or round(total * share) == 0:
        return x.withColumn("kept", F.col("draw").isNotNull() & F.lit(round(total * share) > 0))
    above = (F.col("draw") > last["draw"]) | ((F.col("draw") == last["draw"]) & (noise <= last["tie"]))
    return x.withColumn("kept", F.coalesce(above, F.lit(False)))


def classify(documents: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Keep the documents that read like good ones throughout, by importance resampling.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Good documents have quality 1 and are not
    toxic; all of them are target text, the raw text is all documents. A text is never scored by a
    model that has learned from it, so the good documents also tell how such text fares: the share
    to keep is that of good documents among the labels, or more if ``GOOD_KEPT`` of the good ones
    would not stay otherwise. Returns the columns ``keep``, ``log_weight``, ``draw`` and ``kept``
    for every row. Without a labelled document everything that has text is kept.
    """
    is_good = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    # one bit per id and 64 of them a row, written first: Spark then sees how small the table is and leaves the texts where they are
    word, bit = F.shiftright("doc_id", 6), F.expr("shiftleft(1L, cast(doc_id & 63 AS int))")
    good = stage(labels.where(is_good).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits")), "good")
    is_marked = F.col("_bits").bitwiseAND(bit) != 0
    x = documents.join(good, word == F.col("_word"), "left")
    scored = importance(documents, log_ratios(x, is_marked), keep)
    share = labels.where("quality is not null").agg(F.avg(is_good.cast("double"))).first()[0]
    if share is None:
        return resample(scored, 1.0)
    draws = with_draws(scored).select("doc_id", "draw").where("draw is not null")
    ranked, total = in_order(draws.join(good, word == F.col("_word")).where(is_marked).select("doc_id", "draw"), [F.col("draw"), F.col("doc_id")], "good_draws")
    least = ranked.where(F.col("_position") == int(total * (1 - GOOD_KEPT))).first()
    if least is not None:
        share = max(share, draws.where(F.col("draw") >= least["draw"]).count() / scored.count())
    return resample(scored, share)
