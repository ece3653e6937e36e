"""Removal of repeated runs of lines.

A gram is the shortest run of lines, from some line on or up to some line, with
``gram_words`` words.  Every line of a longer run lies in a gram within that run,
so a line is deleted exactly if it stands in a run of at least ``gram_words``
words that occurred before, whatever stands around the two copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored
from .tables import unused

LETTER = re.compile(rb"[0-9A-Za-z\x80-\xff]")  # what a word has; brackets and rulers alone are none


def grams(words: list[int], gram_words: int) -> set[tuple[int, int]]:
    """First and last line of each gram of one text, from the number of words of each line."""
    found, first, total = set(), 0, 0
    for last, n in enumerate(words):
        total += n
        while total >= gram_words:  # the shortest run from each first line on
            found.add((first, last))
            total -= words[first]
            first += 1
        if first:  # the shortest run up to this line
            begin, rest = first, total
            while rest < gram_words and begin:
                begin -= 1
                rest += words[begin]
            found.add((begin, last))
    return found


def runs_of(text: str, gram_words: int) -> Iterator[tuple[int, int, int]]:
    """Hash, first and last line of each gram."""
    lines = [(k, x) for k, x in enumerate(text.encode("utf-8", "replace").split(b"\n")) if x.strip()]
    hashes = [xxhash.xxh64_intdigest(x.strip()) for _, x in lines]
    for first, last in grams([sum(map(bool, map(LETTER.search, x.split()))) for _, x in lines], gram_words):
        key = hashes[first] if first == last else xxhash.xxh64_intdigest(repr(hashes[first:last + 1]))
        yield key, lines[first][0], lines[last][0]


def line_runs(docs: DataFrame, gram_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key - (1 << 63), doc, first, last)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for key, first, last in runs_of(text, gram_words)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                    ["run", "doc_id", "first", "last"])

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(
        run, "run long, doc_id long, first int, last int")


def repeated_lines(docs: DataFrame, gram_words: int = 3) -> DataFrame:
    """doc_id and ``cuts``, the line ranges (first, last) of its text that occur
    earlier: in a text with a smaller doc_id, or further up in the same one, where the
    first copy must have ended."""
    runs = line_runs(docs, gram_words)
    earliest = (runs.groupBy("run").agg(F.min(F.struct("doc_id", "first", "last")).alias("origin"), F.count("*").alias("n"))
                .where("n > 1").select("run", "origin"))
    earliest = stored(earliest, "earliest-runs")  # joined straight from storage, so Spark can split the most common runs over tasks
    return (runs.join(earliest, "run").where((F.col("doc_id") > F.col("origin.doc_id")) | (F.col("first") > F.col("origin.last")))
            .groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("cuts")))


def without(text: str, cuts: list[dict]) -> tuple[str, int]:
    """``text`` without the cut lines, and how many those are."""
    lines, kept, at = text.split("\n"), [], 0
    for cut in sorted(cuts, key=lambda c: c["first"]):
        kept += lines[at:cut["first"]]
        at = max(at, cut["last"] + 1)
    kept += lines[at:]
    return "\n".join(kept), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, gram_words: int = 3,
                        removed: str = "removed_lines") -> DataFrame:
    """``docs`` with repeated runs of lines deleted from ``text``, and the number
    of deleted lines in a new column ``removed``.

    The first copy of each run stays; every later one of at least ``gram_words``
    words goes, from end to end, down to single lines such as a footer.  Shorter
    lines ("Yes.", and all without letters or digits) go only with a repeated neighbour.  Blank lines don't count and go with
    the run around them.  Null and empty texts and rows without doc_id stay
    as they are; two rows with the same doc_id and text are no repeat of each other.
    """
    cuts = unused(docs, "cuts")
    found = repeated_lines(docs, gram_words).select(
        F.col("doc_id").alias(cuts + "_of"), F.col("cuts").alias(cuts))
    joined = docs.join(found, docs["doc_id"] == F.col(cuts + "_of"), "left").drop(cuts + "_of")
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(column).to_pylist(), [0] * batch.num_rows
            for row, ranges in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if ranges:
                    texts[row], counts[row] = without(texts[row], ranges)
            arrays = list(batch.columns)
            arrays[column], arrays[-1] = pa.array(texts, pa.string()), pa.array(counts, pa.int32())
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[:-1], removed])

    return joined.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(removed, T.IntegerType())]))
