"""Selection of texts that resemble good ones, by importance resampling.

Two generative models of hashed n-grams are counted: one of all texts, one of
texts labelled good.  The log-ratio of a text's probabilities under the two is
its importance weight.  Adding Gumbel noise and taking the largest sums draws
texts without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .words import U64, lanes, mix, slices, text_bytes

BUCKETS = 1 << 16
SIZES = (5,)  # n-gram lengths in bytes


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and row of each n-gram of the texts, one length after the other."""
    data, at = text_bytes(texts)
    eight, row = lanes(data), np.repeat(np.arange(len(texts)), np.diff(at))
    for n in SIZES:
        fits = np.arange(len(data)) + n <= at[1:][row]
        key = mix((eight[:-1] & U64((1 << 8 * n) - 1)) + U64(n))[fits]
        yield (key >> U64(48)).astype(np.int64), row[fits]


def models(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """The log-ratio of each bucket's probability in good texts and in all.

    ``good`` (doc_id) is small enough to send to every task.  Each task counts
    all its texts into one row for each bucket, and Spark adds the rows up.
    """
    marked = docs.join(F.broadcast(good.select("doc_id", F.lit(1).alias("good"))), "doc_id", "left").select("text", "good")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches, "text"):
            is_good = ~np.isnan(batch.column(1).to_numpy(zero_copy_only=False).astype(float))
            for bucket, row in features(batch.column(0)):
                total[0] += np.bincount(bucket, minlength=BUCKETS)
                total[1] += np.bincount(bucket[is_good[row]], minlength=BUCKETS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])],
                                         ["bucket", "n", "good"])

    sums = (marked.mapInArrow(count, "bucket long, n long, good long").groupBy("bucket")
            .agg(F.sum("n").alias("n"), F.sum("good").alias("good")).toPandas())
    counts = np.ones((2, BUCKETS))
    counts[:, sums["bucket"]] += sums[["n", "good"]].to_numpy().T
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return logs[1] - logs[0]


def weights(docs: DataFrame, ratio: np.ndarray, seed: int) -> DataFrame:
    """doc_id, log_weight of the whole text, and the weight with Gumbel noise
    that depends on the seed and the id alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            total = np.zeros(batch.num_rows)
            for bucket, row in features(batch.column(1)):
                total += np.bincount(row, ratio[bucket], batch.num_rows)
            ids = batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False)
            even = (mix(mix(ids.astype(np.int64).view(U64) + U64(seed))) >> U64(11)).astype(float)
            noise = -np.log(-np.log((even + 0.5) / 2.0 ** 53))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total), pa.array(total + noise)],
                                             ["doc_id", "log_weight", "draw"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, log_weight double, draw double")


def kth_largest(rows: DataFrame, key: str, k: int, at_once: int = 10000, bins: int = 1024) -> float:
    """The ``k``-th largest value of ``key``, closed in on by histograms of at
    most ``bins`` rows until few values remain; nothing is sorted as a whole."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    above = 0
    while low < high:
        inside = rows.where(F.col(key).between(low, high))
        spot = F.least(F.floor((F.col(key) - low) / (high - low) * bins), F.lit(bins - 1))
        parts = inside.groupBy(spot.alias("spot")).agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high"))
        for part in sorted(parts.collect(), key=lambda p: -p["spot"]):
            if above + part["n"] >= k:
                break
            above += part["n"]
        low, high = part["low"], part["high"]
        if part["n"] <= at_once:
            values = inside.where(F.col(key).between(low, high)).select(key).toPandas()[key]
            return float(values.sort_values(ascending=False).iloc[k - above - 1])
    return low


def select_quality(docs: DataFrame, labels: DataFrame, share: float | None = None, most_good: int = 20000,
                   seed: int = 11) -> DataFrame:
    """doc_id, log_weight and draw of the selected rows of ``docs``.

    ``share`` of all rows is drawn; unless given, it is the share of labelled
    texts with quality 1.  The model of good texts is counted on at most
    ``most_good`` of these, picked by a hash of the id; the other model, the
    weights and the draw cover every row and whole texts.  A null or empty text
    has weight 0; repeated rows are drawn together, up to the wanted number.
    """
    labelled = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    if share is None:
        share = labelled.agg(F.avg("quality")).first()[0] or 0.0
    good = labelled.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_good)
    rows = stored(weights(docs, models(docs, good), seed), "quality-weights")
    k = round(share * rows.count())
    if not k:
        return rows.where(F.lit(False))
    least = kth_largest(rows, "draw", k)
    sure = rows.where(F.col("draw") > least)
    return sure.unionByName(rows.where(F.col("draw") == least).orderBy("doc_id").limit(k - sure.count()))
