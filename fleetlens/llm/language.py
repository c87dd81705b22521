"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import ngrams, tokens
from fleetlens.llm.staging import stage, unit_hash
from fleetlens.session import ship_package

NGRAM, BITS = 3, 12
# labelled texts per language that are clustered, and centroids per language
SAMPLE, CENTROIDS = 1_000, 4


class Model(NamedTuple):
    """Centroids (unit vectors), their languages, the least cosine each accepts, and the weights of the n-grams."""

    languages: list[str]
    centroids: np.ndarray
    accepts: np.ndarray
    idf: np.ndarray


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case the letters, those with Latin accents too, and cut all between two words to one space."""
    data = tokens.lower(data)
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    data = np.where(accented, data + np.uint8(0x20), data)
    letter = tokens.ALPHANUMERIC[data] & ~((data >= 0x30) & (data <= 0x39))
    after = np.zeros(len(data), bool)
    after[1:] = letter[:-1]
    keep = letter | after
    return np.where(letter, data, 0x20)[keep].astype(np.uint8), np.concatenate([[0], np.cumsum(keep)])[offsets]


def vectors(data: np.ndarray, offsets: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vectors of damped n-gram counts times ``idf``; a text without n-grams is all zero."""
    doc, bucket = ngrams.buckets(*plain(data, offsets), NGRAM, BITS)
    n = len(offsets) - 1
    x = np.log1p(np.bincount((doc << BITS) + bucket, minlength=n << BITS).reshape(n, -1), dtype=np.float32) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Group unit vectors by cosine; returns unit centroids and each vector's cosine to its own."""
    centers = x[:1]
    while len(centers) < min(k, len(x)):
        # next start: the vector that is farthest from all chosen so far
        centers = np.vstack([centers, x[np.argmin((x @ centers.T).max(axis=1))]])
    for _ in range(rounds):
        own = np.argmax(x @ centers.T, axis=1)
        sums = np.stack([x[own == i].sum(axis=0) if (own == i).any() else centers[i] for i in range(len(centers))])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers, x @ centers.T


def fit(documents: DataFrame, learn: Column) -> Model:
    """Learn from the rows where ``learn`` is true and ``lang`` is known.

    The weight of an n-gram falls with the share of learning texts that have it, counted over all
    of them. Of each language at most ``SAMPLE`` texts, in an order drawn from their keys, are
    clustered, one language per task. A centroid accepts texts that are at least as near as the
    farthest hundredth of the texts it was made from.
    """
    ship_package(documents.sparkSession)
    known = documents.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, texts = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for part in tokens.slices(batch, "text"):
                data, offsets = tokens.flat(part["text"])
                doc, bucket = ngrams.buckets(*plain(data, offsets), NGRAM, BITS)
                seen = np.zeros((part.num_rows, 1 << BITS), bool)
                seen[doc, bucket] = True
                sums += seen.sum(axis=0)
                texts += part.num_rows
        # the number of texts goes under a bucket of its own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, 1 << BITS)), pa.array(np.concatenate([[texts], sums]))], ["bucket", "n"])

    rows = known.select("text").mapInArrow(presence, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((1 << BITS) + 1)
    counts[rows["bucket"].to_numpy(np.int64) + 1] = rows["n"]
    idf = np.log((counts[0] + 1) / (counts[1:] + 1)).astype(np.float32) + 0.1

    # first a draw of about twice as many as needed, so that no task gets all rows of a language;
    # the sizes are one row per language
    sizes = known.groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("_size"))
    drawn = known.select("doc_id", "lang").join(F.broadcast(sizes), F.col("lang") == F.col("_lang"))
    drawn = drawn.where(unit_hash(F.col("doc_id")) * F.col("_size") < 2 * SAMPLE)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = drawn.select("doc_id", "lang").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= SAMPLE)
    # at most SAMPLE rows per language
    chosen = F.broadcast(chosen.select(F.col("doc_id").alias("_id")).distinct())
    sample = known.select("doc_id", "lang", "text").join(chosen, F.col("doc_id") == F.col("_id"), "left_semi")

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        x = vectors(*tokens.flat(pa.array(rows["text"])), idf)
        centers, near = cluster(x[x.any(axis=1)], CENTROIDS) if x.any() else (x[:0], x[:0])
        own = near.argmax(axis=1)
        accepts = [np.quantile(near[own == i, i], 0.01) if (own == i).any() else 1.0 for i in range(len(centers))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "accepts": accepts, "center": list(centers.astype(float))})

    made = sample.groupBy("lang").applyInPandas(centroids, "lang string, accepts double, center array<double>")
    # CENTROIDS rows per language
    made = made.orderBy("lang", "accepts").toPandas()
    centers = np.stack(made["center"]) if len(made) else np.zeros((0, 1 << BITS))
    return Model(list(made["lang"]), centers.astype(np.float32), made["accepts"].to_numpy(np.float64), idf)


def identify(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return the key, ``lang_pred``, ``score`` and ``accepted`` for every whole text.

    ``score`` is the cosine to the nearest centroid, 0 to 1, and ``lang_pred`` that centroid's
    language. ``accepted`` is false if the text lies farther from it than nearly all texts that the
    centroid was made from, as texts in an unknown language or noise do. Texts without a letter,
    null ones too, get ``und`` and 0, and so do all texts if the model has no language.
    """
    ship_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    x = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"), letters.alias("_letters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, centroids, accepts, idf = sent.value
        names = np.array([*languages, "und"], object)
        for batch in batches:
            for part in tokens.slices(batch, "_text"):
                near = vectors(*tokens.flat(part["_text"]), idf) @ centroids.T
                usable = part["_letters"].to_numpy(zero_copy_only=False) & (len(languages) > 0)
                best = np.where(usable, near.argmax(axis=1), -1) if len(languages) else np.full(part.num_rows, -1)
                score = np.where(usable, np.clip(near.max(axis=1, initial=0), 0, 1), 0).astype(np.float64)
                accepted = usable & (score >= np.append(accepts, 0.0)[best])
                yield pa.RecordBatch.from_arrays(
                    [part["_key"], pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)], ["_key", "lang_pred", "score", "accepted"]
                )

    kind = x.schema["_key"].dataType.simpleString()
    return stage(x.mapInArrow(run, f"_key {kind}, lang_pred string, score double, accepted boolean"), "language").withColumnRenamed("_key", key)
