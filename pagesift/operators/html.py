"""Turn stored HTML bodies into queryable element arrays.

This is the one per-row Python step of the engine: each page body is tokenised
with the standard library's lenient ``html.parser`` inside ``mapInArrow`` (Arrow
batches, no per-row serialisation) and flattened into two arrays per page:

``nodes``
    The page's text nodes in document order (script, style and comment text is
    not text).  Adjacent character data forms one node.
``elements``
    One struct per start tag in pre-order: ``pos`` (array index), ``end_pos``
    (pos of the last descendant), ``parent_pos``, ``tag``, ``attrs`` (first
    value of each name; valueless attributes are ''), ``classes`` (the class
    attribute split on whitespace), ``t0``/``t1`` (the slice
    of ``nodes`` under the element) and ``s0``/``s1`` (the slice of ``nodes``
    under the element's next sibling node; NULL when it has none).

Every extraction rule is then a Spark expression over these arrays, so the
extraction stage needs no shuffle.  Tree building follows the lenient rules of
a forgiving parser: void tags never open, an end tag closes back to its nearest
open match, a stray end tag is ignored and nothing closes implicitly.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from html import unescape
from html.parser import HTMLParser
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# HTML void elements (and their historic aliases): they never have children.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose character data is not document text.
NON_TEXT_TAGS = frozenset(("script", "style"))
# Elements whose content html.parser may read in another mode.
RAW_TAGS = frozenset("script style textarea title xmp iframe noembed noframes noscript plaintext".split())
# Tags as most pages write them: lower case, values in double quotes, no references in them.
PLAIN_TAG = re.compile(r'<(?:([a-z][a-z0-9]*)((?: [a-z][a-z0-9:_-]*="[^"&]*")*)|/([a-z][a-z0-9]*))>')
PLAIN_ATTR = re.compile(r'([a-z][a-z0-9:_-]*)="([^"]*)"')

ELEMENT_TYPE = T.StructType([
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("end_pos", T.IntegerType(), False),
    T.StructField("parent_pos", T.IntegerType(), True),
    T.StructField("tag", T.StringType(), False),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType()), False),
    T.StructField("classes", T.ArrayType(T.StringType()), False),
    T.StructField("t0", T.IntegerType(), False),
    T.StructField("t1", T.IntegerType(), False),
    T.StructField("s0", T.IntegerType(), True),
    T.StructField("s1", T.IntegerType(), True),
])

ELEMENT_FIELDS = tuple(f.name for f in ELEMENT_TYPE.fields)

_ARROW_ELEMENT = pa.struct([
    pa.field("pos", pa.int32(), False),
    pa.field("end_pos", pa.int32(), False),
    pa.field("parent_pos", pa.int32()),
    pa.field("tag", pa.string(), False),
    pa.field("attrs", pa.map_(pa.string(), pa.string()), False),
    pa.field("classes", pa.list_(pa.string()), False),
    pa.field("t0", pa.int32(), False),
    pa.field("t1", pa.int32(), False),
    pa.field("s0", pa.int32()),
    pa.field("s1", pa.int32()),
])


class _PageTree(HTMLParser):
    """Builds the flat element table of one page while tokenising it."""

    def __init__(self, normalize: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.normalize = normalize
        self.nodes: list[str] = []
        # One entry per element in each, in pre-order.
        self.end_pos: list[int] = []
        self.parent_pos: list[int | None] = []
        self.tags: list[str] = []
        self.t0: list[int] = []
        self.t1: list[int] = []
        # The attributes and classes of all elements, and how many each element has.
        self.names: list[str] = []
        self.values: list[str] = []
        self.attr_counts: list[int] = []
        self.classes: list[str] = []
        self.class_counts: list[int] = []
        self._buffer: list[str] = []
        self._open: list[int] = []

    # -- tree bookkeeping -------------------------------------------------
    def _flush(self) -> None:
        if not self._buffer:
            return
        text = "".join(self._buffer)
        self._buffer.clear()
        if self._open and self.tags[self._open[-1]] in NON_TEXT_TAGS:
            return
        if self.normalize and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        self.nodes.append(text)

    def _open_element(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._buffer:
            self._flush()
        classes: list[str] | tuple = ()
        if attrs:
            first: dict[str, str] = {}
            for name, value in attrs:
                first.setdefault(name, value or "")
            self.names += first
            self.values += first.values()
            self.attr_counts.append(len(first))
            if "class" in first:
                classes = first["class"].split()
                self.classes += classes
        else:
            self.attr_counts.append(0)
        self.class_counts.append(len(classes))
        pos, n = len(self.tags), len(self.nodes)
        self.end_pos.append(pos)
        self.parent_pos.append(self._open[-1] if self._open else None)
        self.tags.append(tag)
        self.t0.append(n)
        self.t1.append(n)

    def _close_to(self, index: int) -> None:
        last, n = len(self.tags) - 1, len(self.nodes)
        for pos in self._open[index:]:
            self.end_pos[pos] = last
            self.t1[pos] = n
        del self._open[index:]

    # -- a short way through html.parser for plain tags; all others go its own way ----
    def updatepos(self, i, j):
        return j  # lines aren't counted

    def _plain_tags(self, i: int) -> int:
        """Read the plain tags from ``i`` on, and the text between them; return where they end."""
        rawdata, match, find = self.rawdata, PLAIN_TAG.match, self.rawdata.find
        while (plain := match(rawdata, i)) is not None:
            tag, attrs, closed = plain.groups()
            if closed is not None:
                self.handle_endtag(closed)
            elif tag in RAW_TAGS:
                break
            else:
                self.handle_starttag(tag, PLAIN_ATTR.findall(attrs) if attrs else ())
            i = plain.end()
            text_end = find("<", i)
            if text_end < 0:
                break
            if text_end > i:
                text = rawdata[i:text_end]
                self._buffer.append(unescape(text) if "&" in text else text)
                i = text_end
        return i

    def parse_starttag(self, i):
        end = self._plain_tags(i)
        return end if end > i else super().parse_starttag(i)

    def parse_endtag(self, i):
        end = self._plain_tags(i) if self.cdata_elem is None else i
        return end if end > i else super().parse_endtag(i)

    # -- parser callbacks ---------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._open_element(tag, attrs)
        if tag not in VOID_TAGS:
            self._open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag, attrs):
        self._open_element(tag, attrs)

    def handle_endtag(self, tag):
        if self._buffer:
            self._flush()
        tags, opened = self.tags, self._open
        for i in range(len(opened) - 1, -1, -1):
            if tags[opened[i]] == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        self._buffer.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def finish(self) -> None:
        self.close()
        self._flush()
        self._close_to(0)

    def siblings(self) -> tuple[list[int | None], list[int | None]]:
        """``s0`` and ``s1`` of every element."""
        parents, t0, t1, count = self.parent_pos, self.t0, self.t1, len(self.tags)
        s0: list[int | None] = []
        s1: list[int | None] = []
        for end, parent, n in zip(self.end_pos, parents, t1):
            after = end + 1  # the next element, a sibling if it has the same parent
            sibling = after < count and parents[after] == parent
            if n < (t0[after] if sibling else len(self.nodes) if parent is None else t1[parent]):
                s0.append(n)  # text comes first
                s1.append(n + 1)
            else:
                s0.append(t0[after] if sibling else None)
                s1.append(t1[after] if sibling else None)
        return s0, s1

    def element_tuples(self) -> list[tuple]:
        """The page's elements as tuples in ``ELEMENT_FIELDS`` order."""
        pairs, classes = zip(self.names, self.values), iter(self.classes)
        attrs = [list(islice(pairs, n)) for n in self.attr_counts]
        return list(zip(range(len(self.tags)), self.end_pos, self.parent_pos, self.tags, attrs,
                        [list(islice(classes, n)) for n in self.class_counts], self.t0, self.t1, *self.siblings()))

    def rows(self) -> list[dict]:
        return [dict(zip(ELEMENT_FIELDS, t)) for t in self.element_tuples()]


def parse_html(html: str, normalize: bool = False) -> tuple[list[str], list[dict]]:
    """Parse one body into (nodes, elements); used by the Arrow batch mapper."""
    tree = _PageTree(normalize)
    tree.feed(html)
    tree.finish()
    return tree.nodes, tree.rows()


def _offsets(counts: list[int]) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum(counts, dtype=np.int64))), pa.int32())


class _ElementColumns:
    """The ``elements`` list column of one batch, gathered field by field so
    that Arrow builds it without a Python object per element."""

    def __init__(self) -> None:
        # The fields of ELEMENT_TYPE; attrs and classes as counts, with their strings apart.
        self.fields: list[list] = [[] for _ in ELEMENT_FIELDS]
        self.strings: list[list[str]] = [[], [], []]
        self.counts: list[int] = []
        self.nulls: list[bool] = []

    def add(self, tree: _PageTree | None) -> None:
        self.nulls.append(tree is None)
        self.counts.append(0 if tree is None else len(tree.tags))
        if tree is None:
            return
        for column, values in zip(self.fields, (range(len(tree.tags)), tree.end_pos, tree.parent_pos, tree.tags, tree.attr_counts,
                                                tree.class_counts, tree.t0, tree.t1, *tree.siblings())):
            column += values
        for column, values in zip(self.strings, (tree.names, tree.values, tree.classes)):
            column += values

    def array(self) -> pa.Array:
        names, values, classes = (pa.array(strings, pa.string()) for strings in self.strings)
        children = []
        for field, column in zip(_ARROW_ELEMENT, self.fields):
            if field.name == "attrs":
                children.append(pa.MapArray.from_arrays(_offsets(column), names, values))
            elif field.name == "classes":
                children.append(pa.ListArray.from_arrays(_offsets(column), classes))
            else:
                children.append(pa.array(column, field.type))
        structs = pa.StructArray.from_arrays(children, fields=list(_ARROW_ELEMENT))
        return pa.ListArray.from_arrays(_offsets(self.counts), structs, mask=pa.array(self.nulls, pa.bool_()))


def _few_bodies(batches: Iterator[pa.RecordBatch], limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of html, or one longer
    body: parsed pages take many times the memory of their bodies."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("html")), 0).to_pylist()
        begin = held = 0
        for row, size in enumerate(sizes):
            if row > begin and held + size > limit:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += size
        yield batch.slice(begin)


def _parse_batches(batches: Iterator[pa.RecordBatch], normalize: bool,
                   keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in _few_bodies(batches):
        bodies = batch.column("html").to_pylist()
        nodes_out, errors = [], []
        elements = _ElementColumns()
        for body in bodies:
            if body is None:
                nodes_out.append(None)
                elements.add(None)
                errors.append(None)
                continue
            try:
                tree = _PageTree(normalize)
                tree.feed(body)
                tree.finish()
            except Exception as exc:  # a body that cannot be parsed becomes a row
                nodes_out.append(None)
                elements.add(None)
                errors.append(f"parse_error: {exc}")
                continue
            nodes_out.append(tree.nodes)
            elements.add(tree)
            errors.append(None)
        arrays = [batch.column(name) for name in keep]
        arrays += [
            pa.array(nodes_out, type=pa.list_(pa.string())),
            elements.array(),
            pa.array(errors, type=pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + ["nodes", "elements", "parse_error"])


def parse_pages(pages: DataFrame, normalize: bool = True) -> DataFrame:
    """Add ``nodes``, ``elements`` and ``parse_error`` to a table holding an
    ``html`` column; every other column passes through and ``html`` is dropped.

    NULL html gives NULL arrays.  With ``normalize`` the text nodes are put in
    Unicode NFC, which the cleaning rules need; keep it off to see text exactly
    as stored.  Select only the needed columns first: the Python stage reads
    every input column.
    """
    keep = [f.name for f in pages.schema.fields if f.name != "html"]
    schema = T.StructType(
        [f for f in pages.schema.fields if f.name != "html"]
        + [
            T.StructField("nodes", T.ArrayType(T.StringType()), True),
            T.StructField("elements", T.ArrayType(ELEMENT_TYPE), True),
            T.StructField("parse_error", T.StringType(), True),
        ]
    )

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _parse_batches(batches, normalize, keep)

    return pages.mapInArrow(mapper, schema)


def spread_if_small(df: DataFrame, scan: DataFrame) -> DataFrame:
    """Spread ``df`` over the cores when ``scan``, the plain table scan whose
    partitioning it keeps, has fewer splits than there are cores.

    Parsing is CPU-bound, and a small table stored as one row group arrives as
    a single partition.  Each core gets several tasks, so that none takes long.
    Large scans already have at least that many splits, of limited size,
    and are parsed where they are read, without a shuffle.  Only a plain scan
    (filters and projections) may be asked: counting the partitions of a plan
    with an exchange would run that exchange."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < cores:
        return df.repartition(4 * cores)
    return df
