"""Near-duplicate groups by SimHash.

Each text gets a 64-bit fingerprint of its word shingles.  Distinct
fingerprints are laid out in tiles of similar population counts; two tiles are
compared bit by bit unless their counts alone already differ by more than the
allowed distance.  Links are thinned to spanning forests inside each task, and
connected components are found by joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

_LOW = np.uint64(0x0101010101010101)
PARTS = 4  # population counts are taken of so many 16-bit parts


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Bit k is 1 if it is set in over half of the shingles' XXH64 (seed 42);
    without words the fingerprint is 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(size) - 1
    n = max(1, len(words) - shingle + 1)
    starts, ends = (ends - size + 1)[:n].tolist(), ends[-n:].tolist()
    h = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends)), np.uint64, n)
    count = np.zeros((8, 8), np.int64)
    for k in range(8):  # bit k of all eight bytes at once, in byte counters
        for part in np.add.reduceat((h >> np.uint64(k)) & _LOW, np.arange(0, n, 255)).view(np.uint8).reshape(-1, 8):
            count[:, k] += part
    return int(np.packbits(2 * count > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and the fingerprint of the whole text as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def gaps(low_a, high_a, low_b, high_b) -> np.ndarray:
    """The least distance between boxes of population counts, for each pair: no
    two fingerprints from the two boxes differ in fewer bits."""
    apart = np.maximum(low_a[:, None] - high_b[None], low_b[None] - high_a[:, None])
    return np.maximum(apart, 0).sum(axis=2)


def counts_of(prints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, PARTS)).astype(np.int16)


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of nodes ``a`` and ``b``; each node points at its root."""
    while True:
        x, y = root[a], root[b]
        open_ = x != y
        if not open_.any():
            return
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def tile_links(prints: np.ndarray, others: np.ndarray, radius: int, block: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles (or within one, given
    twice), as pairs of fingerprints."""
    sides = []
    for side in (prints, others):
        counts = counts_of(side)
        order = np.lexsort(counts.T[::-1])
        at = np.arange(0, len(side), block)
        sides.append((side[order], np.minimum.reduceat(counts[order], at), np.maximum.reduceat(counts[order], at)))
    (a, low_a, high_a), (b, low_b, high_b) = sides
    root = np.arange(len(a) + len(b))
    for i, j in np.argwhere(gaps(low_a, high_a, low_b, high_b) <= radius):
        x, y = a[i * block:(i + 1) * block], b[j * block:(j + 1) * block]
        near = np.bitwise_count(x[:, None] ^ y[None]) <= radius
        r, c = np.nonzero(near)
        merge(root, r + i * block, c + j * block + len(a))
    every = np.concatenate([a, b])
    child = np.flatnonzero(every != every[root])
    return every[child], every[root[child]]


def links(prints: DataFrame, radius: int, tile_rows: int = 8192, most_tiles: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits.

    ``prints`` holds distinct fingerprints.  Tiles are cut along the population
    counts of the four 16-bit parts: their histogram has at most 17**4 rows
    whatever the input, and there are at most ``most_tiles`` tiles.
    """
    spark = prints.sparkSession
    part = lambda k: F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF)))
    cell = sum((part(k) * 17 ** (PARTS - 1 - k) for k in range(PARTS)), F.lit(0)).cast("int")
    placed = prints.select("fingerprint", cell.alias("cell"))
    cells = placed.groupBy("cell").agg(F.count("*").alias("n")).toPandas().sort_values("cell")
    if not len(cells):
        return spark.createDataFrame([], "a long, b long")
    end = cells["n"].cumsum().to_numpy()
    cells["start"] = end - cells["n"]
    tile_rows = max(tile_rows, -(-int(end[-1]) // most_tiles))
    counts = np.stack([cells["cell"].to_numpy() // 17 ** (PARTS - 1 - k) % 17 for k in range(PARTS)], axis=1)
    tiles = np.arange(-(-end[-1] // tile_rows))
    from_ = np.searchsorted(end, tiles * tile_rows, "right")
    to = np.searchsorted(end, np.minimum((tiles + 1) * tile_rows, end[-1]), "left") + 1
    low = np.stack([counts[a:b].min(axis=0) for a, b in zip(from_, to)])
    high = np.stack([counts[a:b].max(axis=0) for a, b in zip(from_, to)])
    left, right = np.nonzero(np.triu(gaps(low, high, low, high) <= radius))
    pairs = spark.createDataFrame(pd.DataFrame({"a": left, "b": right}))
    spot = F.col("start") + F.pmod(F.xxhash64("fingerprint"), F.col("n"))
    # One row for each tile, which tile_rows bounds; tiles are sent about whole.
    tiled = (placed.join(F.broadcast(spark.createDataFrame(cells)), "cell")
             .groupBy(F.floor(spot / tile_rows).alias("tile")).agg(F.collect_list("fingerprint").alias("prints")))
    both = (pairs.join(tiled.select(F.col("tile").alias("a"), F.col("prints").alias("left")), "a")
            .join(tiled.select(F.col("tile").alias("b"), F.col("prints").alias("right")), "b").repartition("a", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column("left"), batch.column("right")):
                found = tile_links(a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64), radius)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

    return both.mapInArrow(compare, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node it is connected with, for each node of
    ``edges`` (a, b).  Each round links neighbours to the smallest node near
    them; hubs are only ever aggregated or joined, never gathered."""
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        high = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = high.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(high.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint (long) and component_id for each row of ``docs``.

    Texts link when their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest doc_id reachable over links.  A null or empty
    text has fingerprint 0 and links like any other.  Repeated rows stay; a row
    without doc_id belongs to its group but never names it.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(stored(links(distinct.select("fingerprint"), radius), "fingerprint-links"))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
