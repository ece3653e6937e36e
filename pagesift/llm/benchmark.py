"""Search for benchmark items that leaked into texts, edits allowed.

An item of m words may differ in k words.  Cut into k + 1 pieces, at least one
piece of a leaked copy is unchanged, so every copy shows up as an exact hit of a
piece.  Each hit is checked with Myers' bit-parallel edit distance over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import FOLDED, U64, grams, slices, split_words, whole


@dataclass
class Item:
    item_id: int
    size: int
    budget: int
    bits: dict[int, int]  # for each word's hash, its places in the item


def best_match(item: Item, text: list[int]) -> tuple[int, int]:
    """The least edit distance between the item and any run of words in
    ``text``, and where the first such run ends."""
    full, top = (1 << item.size) - 1, 1 << (item.size - 1)
    plus, minus, score, best, end = full, 0, item.size, item.size, 0
    for at, word in enumerate(text):
        eq = item.bits.get(word, 0)
        cross = (((eq & plus) + plus) ^ plus) | eq | minus
        up, down = minus | ~(cross | plus) & full, plus & cross
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        vertical = eq | minus
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if score < best:
            best, end = score, at + 1
    return best, end


class Pieces:
    """Hash tables of the items' pieces, by their length in words."""

    def __init__(self, ids: list[int], texts: list[str], edits: float, least: int):
        words = split_words(pa.array(texts, pa.string()), FOLDED)
        hashes, self.items, found = words.hashes(), [], {}
        for row, item_id in enumerate(ids):
            own = hashes[words.first[row]:words.first[row + 1]]
            if len(own) < least:
                continue
            budget, bits = int(edits * len(own)), {}
            for k, h in enumerate(own.tolist()):
                bits[h] = bits.get(h, 0) | 1 << k
            cuts = np.linspace(0, len(own), budget + 2).astype(int)
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                found.setdefault(b - a, []).append((int(grams(own[a:b], b - a)[0]), len(self.items), a))
            self.items.append(Item(item_id, len(own), budget, bits))
        self.tables = {}
        for size, rows in found.items():
            rows.sort()
            keys = np.array([r[0] for r in rows], U64)
            quick = np.zeros(1 << 20, bool)
            quick[keys >> U64(44)] = True
            self.tables[size] = quick, keys, rows

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Row, item_id, distance and last word of the best match of each item
        within its budget."""
        words = split_words(texts, FOLDED)
        hashes, rows, spots = words.hashes(), words.rows(), {}
        for size, (quick, keys, pieces) in self.tables.items():
            h = grams(hashes, size)
            for at in np.flatnonzero(quick[h >> U64(44)] & whole(words.first, size)).tolist():
                k = int(np.searchsorted(keys, h[at]))
                while k < len(keys) and keys[k] == h[at]:
                    _, item, offset = pieces[k]
                    spots.setdefault((int(rows[at]), item), set()).add(at - offset)
                    k += 1
        for (row, number), starts in sorted(spots.items()):
            item, done, best = self.items[number], None, None
            for start in sorted(starts):
                if done is not None and start <= done:
                    continue  # the last look went as far as this one would
                low = max(words.first[row], start - item.budget)
                done = start + item.budget
                high = min(words.first[row + 1], done + item.size + item.budget)
                distance, end = best_match(item, hashes[low:high].tolist())
                if distance <= item.budget and (best is None or distance < best[0]):
                    best = distance, int(low + end - words.first[row])
            if best:
                yield row, item.item_id, *best


def item_blocks(items: DataFrame, edits: float, least: int, block_chars: int = 32 << 20) -> Iterator[Pieces]:
    """The pieces of all items, in blocks of about ``block_chars`` characters, so
    that what a task holds doesn't grow with the benchmark."""
    items = items.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toPandas()
        yield Pieces(rows["item_id"].tolist(), rows["text"].tolist(), edits, least)


def leaks(docs: DataFrame, items: DataFrame, edits: float = 0.2, least: int = 5) -> DataFrame:
    """doc_id, item_id, distance and last_word for each benchmark item that
    ``docs`` hold with at most ``edits`` of its words changed, added or missing.

    ASCII case and punctuation don't count.  An item with fewer than
    ``least`` words is no evidence and never matches; null and empty texts
    match nothing.  Of several copies in one text the closest counts, then the
    first.  A repeated document row repeats its matches.
    """
    found = None
    for pieces in item_blocks(items, edits, least):
        def run(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                ids = batch.column(0).to_pylist()
                rows = [(ids[row], *rest) for row, *rest in pieces.matches(batch.column(1))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     ["doc_id", "item_id", "distance", "last_word"])

        part = docs.select("doc_id", "text").mapInArrow(
            run, "doc_id long, item_id long, distance long, last_word long")
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, distance long, last_word long")


def without_leaks(docs: DataFrame, items: DataFrame, edits: float = 0.2, least: int = 5) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item (see :func:`leaks`)."""
    column = docs.columns.index("text")
    for pieces in item_blocks(items, edits, least):
        def run(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[[m[0] for m in pieces.matches(batch.column(column))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
