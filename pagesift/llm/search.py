"""Ranked lexical search: the best texts for each of a set of queries.

A text's score is the sum, over the distinct terms of a query, of the term's weight
times an impact that grows with its occurrences and falls with the text's length.
Each task indexes its texts in segments: one posting list for each term, with a
sparse table that finds the largest impact in any range of the list in two looks.  The
sum of these maxima bounds every text of an interval.  Search opens the intervals with
the largest bounds first; each is split at the text that holds its largest single
impact.  That text is scored, and an interval is dropped once its bound can't reach the
best texts found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import FOLDED, slices, split_words

AT_ONCE = 64  # intervals that are opened together


@dataclass
class Queries:
    """``terms``: sorted hashes of all terms; ``items``: for each item id, the places
    of its terms in them."""

    terms: np.ndarray
    items: dict[int, np.ndarray]

    @staticmethod
    def of(rows: list[tuple[int, str]]) -> Queries:
        words = split_words(pa.array([text for _, text in rows], pa.string()), FOLDED)
        terms, number = np.unique(words.hashes(), return_inverse=True)
        items: dict[int, np.ndarray] = {}
        for (item, _), a, b in zip(rows, words.first, words.first[1:]):
            items[item] = np.union1d(items.get(item, number[:0]), number[a:b])
        return Queries(terms, items)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of terms of each text, then (term, row, occurrences) of those asked for."""
        words = split_words(texts, FOLDED)
        hashes = words.hashes()
        place = np.minimum(np.searchsorted(self.terms, hashes), max(0, len(self.terms) - 1))
        hit = self.terms[place] == hashes if len(self.terms) else np.zeros(len(hashes), bool)
        pair, times = np.unique(place[hit] * len(texts) + words.rows()[hit], return_counts=True)
        return np.diff(words.first), pair // max(1, len(texts)), pair % max(1, len(texts)), times


@dataclass
class Statistics:
    """Texts with a term, terms in all texts, and the weight of each term asked for."""

    texts: int
    total: int
    weights: np.ndarray

    def impacts(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        norm = 50 + 50 * length * self.texts // max(1, self.total)
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm))


def statistics(docs: DataFrame, queries: Queries) -> Statistics:
    """Counts over all texts; each task adds up its own before they are summed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(queries.terms) + 2, np.int64)  # holders of each term, texts, terms in all
        for batch in slices(batches, "text"):
            length, term, _, _ = queries.find(batch.column(0))
            sums += np.concatenate([np.bincount(term, minlength=len(queries.terms)), [np.count_nonzero(length), length.sum()]])
        there = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(sums[there])], ["place", "n"])

    sums = np.zeros(len(queries.terms) + 2, np.int64)
    for place, n in docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        sums[place] = n
    *holders, texts, total = sums.tolist()
    weights = np.floor(1000 * np.log((2 * texts + 2) / (2 * np.array(holders, np.float64) + 1)))
    return Statistics(texts, total, weights.astype(np.int64))


class Segment:
    """Posting lists of some texts, sorted by term and then by text.  ``docs`` are the
    ids, ascending; postings name their places."""

    def __init__(self, docs: np.ndarray, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int):
        order = np.lexsort([doc, term])
        self.docs, self.doc, self.impact = docs, doc[order], impact[order]
        self.keys = term[order] * len(docs) + self.doc
        self.lists = np.searchsorted(term[order], np.arange(terms + 1))
        best, width = np.arange(len(doc)), 1  # the first largest impact among the next ``width`` postings
        self.tables = [best]
        while 2 * width <= np.diff(self.lists).max(initial=0):
            left, right = best[:-width], best[width:]
            best = np.where(self.impact[left] >= self.impact[right], left, right)
            best = np.concatenate([best, self.tables[0][len(best):]])
            self.tables.append(best)
            width *= 2
        self.tables = np.stack(self.tables)

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The posting with the first largest impact in each range."""
        level = np.frexp(high - low)[1] - 1
        left, right = self.tables[level, low], self.tables[level, high - (1 << level)]
        return np.where(self.impact[left] >= self.impact[right], left, right)


class Best:
    """The ``k`` best texts so far: highest scores, then smallest ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort([ids, -scores])[:self.k]
        self.scores, self.ids = scores[order], ids[order]

    def admits(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether texts with these scores and ids would still get in."""
        if len(self.ids) < self.k:
            return scores > 0
        return (scores > self.scores[-1]) | (scores == self.scores[-1]) & (ids < self.ids[-1])


def search(segment: Segment, terms: np.ndarray, best: Best) -> None:
    """Add the texts of ``segment`` that belong to the best for these terms.

    An interval is a row of ranges, one in the list of each term that still occurs in
    it; ``own`` says to which interval a range belongs."""
    low, high = segment.lists[terms], segment.lists[terms + 1]
    term, own = terms[low < high], np.zeros(np.count_nonzero(low < high), np.int64)
    low, high = low[low < high], high[low < high]
    waiting = None  # intervals by bound: (bound, cut, term, own, low, high)
    while True:
        if len(own):
            _, starts, own = np.unique(own, return_index=True, return_inverse=True)
            top = segment.largest(low, high)
            impact = segment.impact[top]
            bound = np.add.reduceat(impact, starts)
            peak = impact == np.maximum.reduceat(impact, starts)[own]
            cut = np.minimum.reduceat(np.where(peak, segment.doc[top], len(segment.docs)), starts)
            new = bound, np.minimum.reduceat(segment.doc[low], starts), cut, term, own, low, high
            if waiting is None:
                waiting = new
            else:
                shifted = (*new[:4], own + len(waiting[0]), *new[5:])
                waiting = tuple(np.concatenate(pair) for pair in zip(waiting, shifted))
        if waiting is None or not len(waiting[0]):
            return
        bound, first, cut, term, own, low, high = waiting
        alive = best.admits(bound, segment.docs[first])
        opened = alive.copy()
        if np.count_nonzero(alive) > AT_ONCE:
            opened &= bound >= np.partition(bound[alive], -AT_ONCE)[-AT_ONCE]
        later = alive & ~opened
        number = np.cumsum(later) - 1
        kept = later[own]
        waiting = bound[later], first[later], cut[later], term[kept], number[own[kept]], low[kept], high[kept]

        number, kept = np.cumsum(opened) - 1, opened[own]
        term, own, low, high, cut = term[kept], number[own[kept]], low[kept], high[kept], cut[opened]
        if not len(cut):
            continue
        middle = np.searchsorted(segment.keys, term * len(segment.docs) + cut[own])
        there = (middle < high) & (segment.doc[np.minimum(middle, len(segment.doc) - 1)] == cut[own])
        scores = np.bincount(own[there], segment.impact[middle[there]], len(cut)).astype(np.int64)
        found = best.admits(scores, segment.docs[cut])
        best.add(scores[found], segment.docs[cut[found]])
        own = np.concatenate([2 * own, 2 * own + 1])
        term, low, high = np.tile(term, 2), np.concatenate([low, middle + there]), np.concatenate([middle, high])
        order = np.argsort(own, kind="stable")
        order = order[low[order] < high[order]]
        term, own, low, high = term[order], own[order], low[order], high[order]


def best_of_tasks(docs: DataFrame, queries: Queries, counts: Statistics, k: int, most_postings: int) -> DataFrame:
    """The ``k`` best texts for each item among those of each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: Best(k) for item in queries.items}
        parts: list[tuple[np.ndarray, ...]] = []

        def finish() -> None:
            ids = np.concatenate([p[0] for p in parts])
            rows = np.cumsum([0, *(len(p[0]) for p in parts)])
            term, doc, impact = (np.concatenate(x) for x in zip(*((p[1], p[2] + at, p[3]) for p, at in zip(parts, rows))))
            order = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            used = impact > 0
            segment = Segment(ids[order], term[used], place[doc[used]], impact[used], len(queries.terms))
            for item, terms in queries.items.items():
                search(segment, terms, best[item])
            parts.clear()

        for batch in slices(batches, "text"):
            length, term, row, times = queries.find(batch.column(1))
            parts.append((batch.column(0).to_numpy(), term, row, counts.impacts(term, times, length[row])))
            if sum(len(p[1]) for p in parts) > most_postings:
                finish()
        if parts:
            finish()
        for item, found in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.ids), item)), pa.array(found.ids), pa.array(found.scores)],
                                             ["item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "item_id long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 50, block_items: int = 2000, most_postings: int = 500_000) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best texts for each item.

    Terms are runs of letters and digits and of all characters beyond ASCII; only A-Z
    are folded.  Null and empty texts hold none and are found by nothing.  Rows of
    ``items`` with one item_id make one query; rows without an id, in either table,
    take no part.  Texts of equal score rank by doc_id, and repeated rows are ranked one
    by one.  Items are searched in blocks of about ``block_items``."""
    docs, items = docs.where("doc_id is not null"), items.where("item_id is not null").select("item_id", "text")
    blocks, out = 1 + items.count() // block_items, None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        queries = Queries.of([(r[0], r[1]) for r in rows])
        found = best_of_tasks(docs, queries, statistics(docs, queries), k, most_postings)
        out = found if out is None else out.unionByName(found)
    first = Window.orderBy(F.desc("score"), "doc_id")
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item_id"]):  # many tasks' bests meet in two steps
        out = out.withColumn("rank", F.row_number().over(first.partitionBy(*keys))).where(F.col("rank") <= k)
    return out.select("item_id", "rank", "doc_id", "score")
