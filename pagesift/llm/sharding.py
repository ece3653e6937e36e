"""Uniform shuffles of a table into shards of exactly equal numbers of rows.

Rows come in blocks (stretches of the stored files) and go to bins (stretches of the
shards), all of known size.  How many rows each block gives to each bin in a uniformly
random order is a matrix of hypergeometric counts.  A tree over the blocks draws it:
each node splits what its blocks still owe every bin between its two halves, so a
task finds the row of its own block in a few steps and nobody holds the whole matrix.
A random order within the block then picks the rows for each bin, one exchange moves
them, and a random order within the bin gives them their slots.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .tables import unused

MOST = 10 ** 9  # numpy draws from fewer rows than this


def large_draw(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """A hypergeometric number of good rows among ``draws`` rows, for totals of any
    size: rejection around the mode, which works for every log-concave law."""
    def log_weight(k: int) -> float:
        rest = draws - k
        return -sum(map(math.lgamma, (k + 1, good - k + 1, rest + 1, bad - rest + 1)))

    low, high = max(0, draws - bad), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    top = log_weight(mode)
    total = math.lgamma(good + bad + 1) - math.lgamma(draws + 1) - math.lgamma(good + bad - draws + 1)
    peak = math.exp(top + math.lgamma(good + 1) + math.lgamma(bad + 1) - total)
    w = 1 + peak / 2
    while True:
        u, v, accept = rng.random(3)
        y = v * w / peak if u <= w / (1 + w) else (w + rng.exponential()) / peak
        k = mode + int(rng.choice((-1, 1))) * round(y)
        if low <= k <= high and accept * min(1.0, math.exp(w - peak * y)) <= math.exp(log_weight(k) - top):
            return k


def split(rng: np.random.Generator, owed: np.ndarray, draws: int) -> np.ndarray:
    """How many of ``draws`` rows, taken at random from the ``owed`` ones, go to each bin."""
    if owed.sum() < MOST:
        return rng.multivariate_hypergeometric(owed, draws, method="marginals")
    out, rest = np.zeros_like(owed), int(owed.sum())
    for k, n in enumerate(owed.tolist()):
        rest -= n
        out[k] = large_draw(rng, n, rest, draws) if n and rest and draws else min(n, draws)
        draws -= int(out[k])
    return out


class Exchange:
    """Random counts of rows that go from blocks to bins.  ``ends`` are the running
    totals of the blocks' rows and ``bins`` the sizes of the bins."""

    def __init__(self, ends: np.ndarray, bins: np.ndarray, seed: int):
        self.ends, self.bins, self.seed = np.concatenate([[0], ends]), bins, seed
        self.left_halves: dict[tuple[int, int], np.ndarray] = {}
        self.last: tuple[int, np.ndarray] | None = None  # rows come block by block

    def row(self, block: int) -> np.ndarray:
        """How many rows ``block`` gives to each bin."""
        low, high, owed = 0, len(self.ends) - 1, self.bins
        while high - low > 1:
            middle = (low + high) // 2
            left = self.left_halves.get((low, high))
            if left is None:
                if len(self.left_halves) > 64:
                    self.left_halves.clear()
                rng = np.random.default_rng([self.seed, low, high])
                left = self.left_halves[low, high] = split(rng, owed, int(self.ends[middle] - self.ends[low]))
            low, high, owed = (low, middle, left) if block < middle else (middle, high, owed - left)
        return owed

    def targets(self, block: int) -> np.ndarray:
        """The bin of each row of ``block``, in random order."""
        if self.last is None or self.last[0] != block:
            order = np.repeat(np.arange(len(self.bins), dtype=np.int32), self.row(block))
            self.last = block, np.random.default_rng([self.seed, block]).permutation(order)
        return self.last[1]


def even_sizes(rows: int, parts: int) -> np.ndarray:
    """``rows`` in ``parts`` sizes that differ by one at most."""
    return (np.arange(1, parts + 1) * rows) // parts - (np.arange(parts) * rows) // parts


def uniform_shards(docs: DataFrame, shards: int, seed: int = 1, as_stored: bool = False, block_rows: int = 50_000) -> DataFrame:
    """``docs`` in a uniformly random order, as ``shard`` (from 0) and ``slot`` (from
    0, gapless in each shard); shards differ by one row at most.  ``seed`` repeats an
    order on the same files.

    Every row counts for itself, whatever it holds: null, empty and repeated rows get
    slots of their own.  Rows are told apart by their place in the stored files.  Say
    ``as_stored`` if ``docs`` is a whole table as its Parquet files hold it;
    any other frame is stored first.  The work of a task is bounded by ``block_rows``
    rows, and an existing column ``shard`` or ``slot`` is replaced."""
    if not as_stored:
        docs = stored(docs, "unsharded")
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    file, row, pick = (unused(docs, name) for name in ("file", "row", "bin"))
    docs = docs.select(*columns, F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
    files = sorted((r[0], r[1], r[2]) for r in docs.groupBy(file).agg(F.count("*"), F.max(row) + 1).collect())
    if any(n != last for _, n, last in files):
        raise ValueError("not a whole table as stored; leave out as_stored")
    sizes, first_block = [], {}
    for name, n, _ in files:
        first_block[name] = len(sizes)
        sizes += [block_rows] * (n // block_rows) + [n % block_rows] * (n % block_rows > 0)
    rows = sum(sizes)
    per_shard = max(1, -(-rows // (shards * block_rows)))
    bins = np.concatenate([even_sizes(int(n), per_shard) for n in even_sizes(rows, shards)])
    exchange = Exchange(np.cumsum(np.array(sizes, np.int64)), bins, seed)

    @F.arrow_udf("int")
    def target(first: pa.Array, places: pa.Array) -> pa.Array:
        part, place = np.divmod(places.to_numpy(zero_copy_only=False), block_rows)
        blocks, out = first.to_numpy(zero_copy_only=False) + part, np.zeros(len(places), np.int32)
        for block in np.unique(blocks).tolist():
            here = blocks == block
            out[here] = exchange.targets(block)[place[here]]
        return pa.array(out)

    starts = docs.sparkSession.createDataFrame(list(first_block.items()), f"`{file}_` string, `{pick}` long")  # one short row for each file
    random_order = Window.partitionBy(pick).orderBy(F.xxhash64(file, row, F.lit(seed)), file, row)
    shard, part = F.floor(F.col(pick) / per_shard), F.col(pick) % per_shard
    in_shard = F.floor((shard + 1) * rows / shards) - F.floor(shard * rows / shards)
    return (docs.join(F.broadcast(starts), F.col(file) == F.col(file + "_"))
            .withColumn(pick, target(pick, row))
            .select(*columns, shard.cast("int").alias("shard"),
                    (F.floor(part * in_shard / per_shard) + F.row_number().over(random_order) - 1).alias("slot")))
