"""Removal of repeated word passages with FM-indexes.

Windows of consecutive words are judged by whether an earlier text holds the same
words.  Each window is filed under its smallest n-gram hash, so equal windows
always meet in the same shard.  First, n-grams that only one text holds are ruled
out, which leaves the few stretches that may repeat.  Each shard then indexes its
stretches: a suffix order, its Burrows-Wheeler transform in a wavelet tree of packed
bits, and backward search that matches all windows word by word at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import freed_shuffles, stored
from .words import U64, Words, as_long, grams, mix, slices, split_words

GRAM = 6  # words in an n-gram that windows are filed under


class WaveletTree:
    """Rank queries on a sequence of numbers, one packed bit row for each level."""

    def __init__(self, values: np.ndarray):
        self.levels, self.size = max(1, int(values.max()).bit_length()), len(values)
        self.rows = []
        for level in reversed(range(self.levels)):
            bits = (values >> level & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little").view(U64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.rows.append((packed, before, len(bits) - int(bits.sum())))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each value occurs before its end, counted from where the
        value's own run starts on the last level."""
        starts, ends = np.zeros_like(ends), ends
        for level, (packed, before, zeros) in zip(reversed(range(self.levels)), self.rows):
            one = (values >> level & 1).astype(bool)
            found = []
            for at in (starts, ends):
                ones = before[at >> 6] + np.bitwise_count(packed[at >> 6] & ((U64(1) << (at & 63).astype(U64)) - U64(1)))
                found.append(np.where(one, zeros + ones, at - ones))
            starts, ends = found
        return ends - starts


class FMIndex:
    """Texts of word numbers (from 1; 0 parts them), for matches of up to
    ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, width = text.astype(np.int64), 1
        while width < depth:  # order by ever longer starts
            after = np.zeros_like(rank)
            after[:-width] = rank[width:]
            _, rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)
            width *= 2
        self.order = np.argsort(rank, kind="stable")
        self.tree = WaveletTree(text[self.order - 1])
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the ranges of matches with ``words`` put first."""
        return self.before[words] + self.tree.rank(words, low), self.before[words] + self.tree.rank(words, high)


def first_holders(words: np.ndarray, sizes: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """For each window of each stretch, the smallest of ``docs`` that holds it.
    The stretches have ``sizes`` words each and stand in a row in ``words``."""
    number, known = pd.factorize(words)
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int((sizes + 1).sum()), np.int64)
    text[np.arange(len(number)) + np.repeat(np.arange(len(sizes)), sizes)] = number + 1
    index = FMIndex(text, window)
    count = sizes - window + 1
    ends = np.repeat(starts + window - 1 - (np.cumsum(count) - count), count) + np.arange(count.sum())
    found = np.repeat(docs, count)
    # The matches of all windows, one word longer each time.  A window whose only match
    # is itself is done: no other stretch holds it.
    left = np.arange(len(ends))
    low, high = index.before[text[ends]], index.before[text[ends] + 1]
    for back in range(1, window):
        several = high - low > 1
        left, low, high = left[several], low[several], high[several]
        low, high = index.extend(text[ends[left] - back], low, high)
    if not len(left):
        return found
    holders = np.repeat(docs, sizes + 1)[index.order]
    which, ranges = pd.factorize(low, sort=True)
    upto = np.zeros(len(ranges), np.int64)
    upto[which] = high
    edges = np.column_stack([ranges, upto]).ravel()
    found[left] = np.minimum.reduceat(np.append(holders, holders[-1:]), edges)[::2][which]
    return found


def filed(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start of each window within one text, the smallest n-gram hash in it,
    and the hashes of all words."""
    hashes = words.hashes()
    least, wide = grams(hashes, min(GRAM, window)), window - min(GRAM, window) + 1
    size = max(0, len(hashes) - window + 1)
    smallest = least[:size].copy()
    for k in range(1, wide):
        np.minimum(smallest, least[k:k + size], out=smallest)
    row = words.rows()
    starts = np.flatnonzero(row[:size] == row[window - 1:window - 1 + size])
    return starts, smallest[starts], hashes


def repeated_grams(docs: DataFrame, window: int, crowded: int, bits: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Two bit tables over slots of n-gram hashes: which slots hold an n-gram of
    more than one text, and which hold one that occurs over ``crowded`` times; and
    how often the n-grams of more than one text occur.

    Their size is fixed.  In a very large collection more slots fill up, and more
    stretches are indexed than need be, but none is missed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column(1))
            starts, keys, _ = filed(words, window)
            row, new = words.rows()[starts], np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([as_long(keys[new] >> U64(54 - bits)), pa.array(ids[row[new]])], ["key", "doc_id"])

    # Ten bits more than a slot's number tell nearly all n-grams of one slot apart;
    # to send whole hashes would only move more.
    spot = "shiftright(key, 10)"
    bit = f"shiftleft(1L, cast({spot} & 63 as int))"
    rows = (docs.mapInArrow(run, "key long, doc_id long").groupBy("key")
            .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).where("a < b")
            .groupBy(F.expr(f"shiftright({spot}, 6)").alias("at"))
            .agg(F.expr(f"bit_or({bit})").alias("shared"), F.expr(f"bit_or(if(n > {crowded}, {bit}, 0L))").alias("crowded"),
                 F.sum("n").alias("n")))
    with freed_shuffles(docs.sparkSession):
        rows = rows.toPandas()
    tables = np.zeros((2, 1 << bits - 6), np.int64)
    tables[:, rows["at"]] = rows[["shared", "crowded"]].to_numpy().T
    return tables[0].view(np.uint8), tables[1].view(np.uint8), int(rows["n"].sum())


def stretches(docs: DataFrame, window: int, shared: np.ndarray, many: np.ndarray, bits: int, crowded: bool) -> DataFrame:
    """doc_id, key, first word and words of each stretch of windows that may repeat
    and are filed under one n-gram: those of crowded n-grams, or all others.

    A word is 32 bits of its hash: two windows that differ in a word are taken for
    equal once in four billion.  A window whose n-gram is crowded is a stretch of its
    own, filed under all its words: a phrase that stands in many surroundings is thus
    spread over all shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has = lambda table, slot: (table[slot >> U64(3)] >> (slot & U64(7)).astype(np.uint8) & 1).astype(bool)
        for batch in slices(batches, "text"):
            words = split_words(batch.column(1))
            starts, keys, hashes = filed(words, window)
            slot = keys >> U64(64 - bits)
            kept = has(shared, slot) & (has(many, slot) == crowded)
            starts, keys = starts[kept], keys[kept]
            if not len(starts):
                continue
            if crowded:
                keys = grams(hashes, window)[starts]
            row, new = words.rows()[starts], np.ones(len(starts), bool)
            if not crowded:
                new[1:] = (starts[1:] != starts[:-1] + 1) | (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
            first = np.flatnonzero(new)
            begin, size = starts[first], np.diff(np.append(first, len(starts))) + window - 1
            at = np.concatenate([[0], np.cumsum(size)])
            flat = hashes[np.repeat(begin - at[:-1], size) + np.arange(at[-1])]
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row[first]]), as_long(keys[first]), pa.array(begin - words.first[row[first]]),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array((flat >> U64(32)).astype(np.uint32).view(np.int32)))], ["doc_id", "key", "first", "words"])

    return docs.mapInArrow(run, "doc_id long, key long, first long, words array<int>")


def search(rows: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest doc_id that holds each window of the stretches ``rows``, and the
    row of each window.  Equal stretches are indexed once."""
    words, docs = rows.column("words").combine_chunks(), rows.column("doc_id").to_numpy()
    sizes = words.value_lengths().to_numpy().astype(np.int64)
    at = np.cumsum(sizes) - sizes
    spot = np.arange(sizes.sum()) - np.repeat(at, sizes)
    sums = np.add.reduceat(mix(words.flatten().to_numpy().view(np.uint32) + (spot.astype(U64) << U64(32))), at)
    _, one, which = np.unique(sums, return_index=True, return_inverse=True)
    least = docs[one]
    np.minimum.at(least, which, docs)
    found = first_holders(words.take(pa.array(one)).flatten().to_numpy(), sizes[one], least, window)
    count = sizes - window + 1
    begin = np.cumsum(count[one]) - count[one]
    row = np.repeat(np.arange(len(count)), count)
    return found[np.repeat(begin[which] - np.cumsum(count) + count, count) + np.arange(len(row))], row


def repeats(docs: DataFrame, window: int = 13, crowded: int = 20000, bits: int = 26, shard_rows: int = 20000) -> DataFrame:
    """doc_id and ``runs`` (first, count): where consecutive windows of ``docs``
    (doc_id, text) start whose words also stand in a text with a smaller doc_id."""
    shared, many, count = repeated_grams(docs, window, crowded, bits)
    shard = F.pmod(F.xxhash64("key"), F.lit(64 + count // shard_rows)).alias("shard")

    def runs(rows: pa.Table) -> pa.Table:
        holders, row = search(rows, window)
        ids, first = rows.column("doc_id").to_numpy(), rows.column("first").to_numpy()
        spot = np.arange(len(row)) - np.searchsorted(row, row) + first[row]
        hit = np.flatnonzero(holders < ids[row])
        new = np.ones(len(hit), bool)
        new[1:] = (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])
        begin = np.flatnonzero(new)
        return pa.table({"doc_id": ids[row[hit[begin]]], "first": spot[hit[begin]], "count": np.diff(np.append(begin, len(hit)))})

    def holders(rows: pa.Table) -> pa.Table:
        return pa.table({"key": rows.column("key"), "same": rows.column("same"), "holder": search(rows, window)[0]})

    # An n-gram that isn't crowded has no more stretches than a usual shard, which takes them all.
    few = (stretches(docs, window, shared, many, bits, crowded=False).select(shard, "doc_id", "first", "words")
           .groupBy("shard").applyInArrow(runs, "doc_id long, first long, count long"))
    # Of the windows of crowded ones, shards take one each, and the rest look it up.
    found = stretches(docs, window, shared, many, bits, crowded=True)
    held = (found.groupBy("key", "words").agg(F.min("doc_id").alias("doc_id"))
            .select(shard, "key", "words", "doc_id", F.xxhash64("words").alias("same"))
            .groupBy("shard").applyInArrow(holders, "key long, same long, holder long"))
    often = (found.select("doc_id", "key", "first", F.xxhash64("words").alias("same")).join(held, ["key", "same"])
             .where("holder < doc_id").select("doc_id", "first", F.lit(1).cast("long").alias("count")))
    return few.unionByName(often).groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("runs"))


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """doc_id, n_words, n_removed and text of each row of ``docs``, without the
    words of any ``window`` consecutive ones that also stand in a text with a
    smaller doc_id.  Words are parted by ASCII white space, and the kept ones are
    joined by one blank.

    What repeats is judged on the texts as given.  A null text counts as empty.
    Repeated rows are no repeat of each other; a row without doc_id keeps its words.
    """
    docs = docs.select("doc_id", "text")
    cuts = stored(repeats(docs.where("doc_id is not null and text is not null"), window), "repeated-passages")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, repeated in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                if repeated.is_valid:
                    depth = np.zeros(len(words) + 1, np.int64)
                    first, count = (repeated.values.field(k).to_numpy() for k in range(2))
                    np.add.at(depth, first, 1)
                    np.add.at(depth, first + count + window - 1, -1)
                    kept = np.cumsum(depth[:-1]) == 0
                    words = [w for w, k in zip(words, kept.tolist()) if k]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return docs.join(cuts, "doc_id", "left").mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
