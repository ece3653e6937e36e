"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams, each with an embedding; a text is
the mean of its words' bags, fed to a linear softmax.  Embeddings and softmax
are trained together in numpy on a bounded sample of labelled texts.  A
misspelt or inflected insult shares most n-grams with the forms seen in
training, so it gets much of their weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import FOLDED, U64, Words, lanes, mix, slices, split_words

SIZES = (3, 4, 5, 6)  # n-gram lengths in bytes


@dataclass
class Bags:
    """Texts as bags of distinct words, and words as bags of n-gram buckets."""

    text: np.ndarray  # for each (text, word) pair: the text, the word, its share of the text
    word: np.ndarray
    share: np.ndarray
    gram: np.ndarray  # for each (word, n-gram) pair: the bucket, the word, its share of the word
    gram_word: np.ndarray
    gram_share: np.ndarray
    texts: int
    words: int


def word_grams(words: Words, at: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of the words numbered ``at``, with marks for the
    word's start and end, and the place in ``at`` each belongs to."""
    size = words.ends[at] - words.starts[at] + 2
    end = np.cumsum(size)
    begin = end - size
    owner = np.repeat(np.arange(len(at)), size)
    data = words.data[np.minimum(np.repeat(words.starts[at] - 1 - begin, size) + np.arange(len(owner)), len(words.data) - 1)]
    data[begin], data[end - 1] = ord("<"), ord(">")
    eight, found, owners = lanes(data), [], []
    for n in SIZES:
        fits = np.flatnonzero(np.arange(len(data)) + n <= end[owner])
        key = mix((eight[fits] & U64((1 << 8 * n) - 1)) + U64(n))
        found.append((key >> U64(32)).astype(np.int64) % buckets)
        owners.append(owner[fits])
    return np.concatenate(found), np.concatenate(owners)


def bags(texts: pa.Array, buckets: int) -> Bags:
    words = split_words(texts, FOLDED)
    _, first, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
    pairs, times = np.unique(words.rows() * max(1, len(first)) + number, return_counts=True)
    text, word = np.divmod(pairs, max(1, len(first)))
    gram, owner = word_grams(words, first, buckets)
    return Bags(text, word, times / np.diff(words.first)[text], gram, owner,
                1 / np.bincount(owner, minlength=len(first))[owner], len(texts), len(first))


def train(texts: pa.Array, labels: np.ndarray, buckets: int = 1 << 20, size: int = 4, epochs: int = 100,
          rate: float = 0.05, prior: float = 10, least_odds: float = 1.5, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax by Adam and return them as one weight for each
    bucket and a bias: what the softmax makes of the embeddings is linear, so
    the log-odds of a text are the mean of its n-grams' weights plus the bias.

    N-grams take part when their log-odds between the labels, smoothed by
    ``prior`` sightings, reach ``least_odds``; all others keep weight zero, so the
    many neutral words of a long text don't drown the few that matter.  The first
    dimension starts as these log-odds, the others at random.
    """
    b, rng = bags(texts, buckets), np.random.default_rng(seed)
    seen = [np.bincount(b.gram, np.bincount(b.word[labels[b.text] == k], minlength=b.words)[b.gram_word], buckets)
            for k in (0, 1)]
    part = (1 + seen[1].sum()) / (2 + seen[0].sum() + seen[1].sum())
    odds = np.log((seen[1] + prior * part) / (seen[0] + prior * (1 - part))) - np.log(part / (1 - part))
    used = np.flatnonzero(np.abs(odds) >= least_odds)
    if not len(used):
        return np.zeros(buckets, np.float32), 0.0
    place = np.full(buckets, -1)
    place[used] = np.arange(len(used))
    kept = place[b.gram] >= 0
    gram, gram_word, gram_share = place[b.gram[kept]], b.gram_word[kept], b.gram_share[kept, None]
    live = np.bincount(gram_word, minlength=b.words)[b.word] > 0  # other words add nothing
    text, word, share = b.text[live], b.word[live], b.share[live, None]

    def total(at: np.ndarray, x: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(at, x[:, k], n) for k in range(x.shape[1])], axis=1)

    e = np.column_stack([odds[used], rng.normal(0, 0.1, (len(used), size - 1))])
    w, bias, target = rng.normal(0, 0.1, (size, 2)), np.zeros(2), np.eye(2)[labels]
    w[0] = -1, 1
    params, gain = [e, w, bias], 0.0
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    for step in range(1, epochs + 1):
        of_text = total(text, total(gram_word, e[gram] * gram_share, b.words)[word] * share, b.texts)
        gain = gain or 1 / (of_text[:, 0].std() + 1e-9)  # the mean over a text is small; bring it to unit size
        z = gain * of_text @ w + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - target) / b.texts
        to_word = total(word, gain * (error @ w.T)[text] * share, b.words)
        slopes = [total(gram, to_word[gram_word] * gram_share, len(used)), gain * of_text.T @ error, error.sum(axis=0)]
        for x, g, (m, v) in zip(params, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-12)
    weights = np.zeros(buckets, np.float32)
    weights[used] = gain * e @ (w[:, 1] - w[:, 0])
    return weights, float(bias[1] - bias[0])


def scores(texts: pa.Array, model: tuple[np.ndarray, float]) -> np.ndarray:
    """The probability of label 1 for each text."""
    weights, bias = model
    words = split_words(texts, FOLDED)
    _, first, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
    gram, owner = word_grams(words, first, len(weights))
    of_word = np.bincount(owner, weights[gram], len(first)) / np.maximum(1, np.bincount(owner, minlength=len(first)))
    total = np.bincount(words.rows(), of_word[number], len(texts))
    return 1 / (1 + np.exp(-(total / np.maximum(1, np.diff(words.first)) + bias)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from training: crc32 of the id as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 6000, most_chars: int = 10000) -> tuple[np.ndarray, float]:
    """Train on at most ``most_rows`` labelled texts of at most ``most_chars``
    characters, picked by a hash of the id among those not held out.  Of equal
    texts one counts.  Without labelled texts every text scores 0.5."""
    sample = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    rows = (docs.where(F.length("text") <= most_chars).select("doc_id", "text")
            .join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label").toPandas()
            .sort_values(["doc_id", "text"]))  # in one order, so that training repeats exactly
    rows = rows.drop_duplicates("text")
    if not len(rows):
        return np.zeros(1, np.float32), 0.0
    return train(pa.array(rows["text"], pa.string()), rows["label"].to_numpy())


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on)
    for each row of ``docs``.  Whole texts are scored, and nothing but the text
    goes into a score.  A null or empty text gets the score of the bias alone."""
    model = fit(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1), model))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    model, column = fit(docs, labels), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(scores(batch.column(column), model) < threshold))

    return docs.mapInArrow(run, docs.schema)
