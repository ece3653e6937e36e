"""Packing of texts into training sequences of one length.

Texts are tokenized and cut into pieces that fit a sequence.  The histogram of
piece lengths, whose size is bounded by the sequence length, is all that packing
looks at: patterns of two or three pieces that fill a sequence exactly are fitted
to it by non-negative least squares, the fit is rounded, and what remains is packed
best-fit first.  Each piece then finds its place by its rank among the pieces of
its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .tokens import encoder
from .words import slices

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, with_ids: bool = False) -> DataFrame:
    """The pieces of each text: its token ids and ``end``, cut into ``capacity``
    ids where it is longer; the first piece takes what is left over.  ids_crc32
    is the checksum of the ids as little-endian 32-bit numbers; ``with_ids`` adds
    the ids.  A null text counts as empty.  The tokenizer's file is read here, so
    the workers need no copy of it."""
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            flat, at = encoder(definition).encode(batch.column(1))
            flat, doc_ids, rows, own = flat.astype("<u4"), batch.column(0).to_pylist(), [], []
            for row, doc_id in enumerate(doc_ids):
                ids = np.append(flat[at[row]:at[row + 1]], np.uint32(end))
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b])))
                    if with_ids:
                        own.append(ids[a:b])
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            if with_ids:
                columns.append(pa.array(own, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

    return docs.select("doc_id", "text").mapInArrow(run, PIECE + ", ids array<int>" * with_ids)


def exact_patterns(have: np.ndarray, capacity: int, most: int = 60000) -> np.ndarray:
    """Rows of two or three lengths (0: none) that fill a sequence exactly, from
    the lengths that occur; the third kind is thinned to about ``most`` rows."""
    lengths = np.flatnonzero(have)
    a, b = np.meshgrid(lengths, np.concatenate([[0], lengths]), indexing="ij")
    c = capacity - a - b
    fits = (a >= b) & (b >= c) & (c >= 0) & ((b > 0) | (c == 0))
    a, b, c = a[fits], b[fits], c[fits]
    real = (c == 0) | (have[c] > 0)
    a, b, c = a[real], b[real], c[real]
    step = 1 + len(a) // most
    kept = (c == 0) | ((a + 2 * b) % step == 0)
    return np.stack([a[kept], b[kept], c[kept]], axis=1)


def fit(patterns: np.ndarray, have: np.ndarray, steps: int = 200) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the
    histogram, by accelerated projected gradients."""
    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), np.repeat(x, 3), len(have))
        total[0] = 0
        return total

    x = y = np.zeros(len(patterns))
    probe = np.ones(len(patterns))
    for _ in range(10):  # the largest curvature, by power iteration
        probe = used(probe)[patterns].sum(axis=1)
        size = np.linalg.norm(probe)
        probe /= size
    t = 1.0
    for _ in range(steps):
        slope = (used(y) - have)
        slope[0] = 0
        new = np.maximum(0, y - slope[patterns].sum(axis=1) / (1.05 * size))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y, x, t = new + (t - 1) / t_new * (new - x), new, t_new
    return x


def plan(histogram: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces as rows (length, first rank, number of pieces, first
    sequence, offset, pieces of this length for each sequence)."""
    left, done = histogram.astype(np.int64).copy(), np.zeros(len(histogram), np.int64)
    rows, sequences = [], 0

    def place(members: list[tuple[int, int]], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length, each in members:
            rows.append((length, int(done[length]), times * each, sequences, offset, each))
            done[length] += times * each
            left[length] -= times * each
            offset += length * each
        sequences += times

    if left[capacity]:
        place([(capacity, 1)], int(left[capacity]))
    patterns = exact_patterns(left, capacity)
    if len(patterns):
        times = np.rint(fit(patterns, left)).astype(np.int64)
        for k in np.argsort(-times, kind="stable"):
            if not times[k]:
                break
            lengths, each = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            fits = min(int(times[k]), int((left[lengths] // each).min()))
            if fits:
                place([(int(a), int(n)) for a, n in zip(lengths[::-1], each[::-1])], fits)
    there = sorted(np.flatnonzero(left).tolist())
    while there:  # the longest piece left, then always the longest that still fits
        members, room, top = [], capacity, len(there)
        while top and room:
            top = int(np.searchsorted(there[:top], room, "right"))
            if top:
                length = there[top - 1]
                each = min(room // length, int(left[length]))
                members.append((length, each))
                room -= length * each
                top -= 1
        place(members, min(int(left[a]) // n for a, n in members))
        there = [a for a in there if left[a]]
    return rows


def pack(pieces: DataFrame, capacity: int = 2048, bucket_rows: int = 1_000_000) -> DataFrame:
    """``pieces`` with sequence_id and offset, in as few sequences as the plan
    finds.  ``pieces`` is read several times, so store it first.

    Ranks are counted in hash buckets within each length, so one very common
    length is spread over many tasks.
    """
    buckets = 64 + pieces.count() // bucket_rows
    spread = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = spread.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = sizes.select("length", "bucket", (F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before"))
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = (spread.withColumn("rank", F.row_number().over(order) - 1).join(before, ["length", "bucket"])
              .select(*pieces.columns, (F.col("rank") + F.col("before")).alias("rank")))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    rows = np.array(sorted(plan(histogram, capacity)), np.int64).reshape(-1, 6)
    keys = rows[:, 0] << 44 | rows[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, _, sequence, offset, each = rows[np.searchsorted(keys, length << 44 | rank, "right") - 1].T
            turn, place = np.divmod(rank - first, np.maximum(each, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + place * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"{n} {t}" for n, t in pieces.dtypes)
    return ranked.mapInArrow(run, f"{kinds}, sequence_id long, offset long")


def packed_texts(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset for each
    piece of each row of ``docs``.  Null and empty texts are one id long; a
    repeated row is packed again."""
    return pack(stored(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """sequence_id and ids of each packed sequence, ready for training."""
    pieces = pack(stored(token_pieces(docs, tokenizer, capacity, with_ids=True), "piece-ids"), capacity)
    return (pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids")))
