"""The Arrow batch parser: one output row per input row, NULL bodies give
NULL arrays, and the element column equals the per-page parse."""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa

from pagesift.operators.html import _ARROW_ELEMENT, _PageTree, _parse_batches, parse_html, spread_if_small

BODIES = [
    '<div class="a b"><p>one<br>two</p><a href="/x" id=k>link</a></div>tail',
    None,
    "plain text, no tags",
    "",
    "<ul><li>1<li>2</ul></p><img src=i.png><script>var a = '<b>';</script>",
]


def test_batch_matches_per_page_parse():
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(len(BODIES)), pa.int64()), pa.array(BODIES, pa.string())], names=["page_id", "html"])
    out = list(_parse_batches(iter([batch]), True, ["page_id"]))
    assert len(out) == 1
    got = out[0]
    assert got.schema.names == ["page_id", "nodes", "elements", "parse_error"]
    assert got.column("page_id").to_pylist() == list(range(len(BODIES)))
    expected = [None if b is None else parse_html(b, True)[1] for b in BODIES]
    assert got.column("elements").equals(pa.array(expected, type=pa.list_(_ARROW_ELEMENT)))
    nodes = got.column("nodes").to_pylist()
    assert nodes[1] is None
    assert nodes[2] == ["plain text, no tags"]
    assert nodes[3] == []
    assert got.column("elements").to_pylist()[2] == []
    assert got.column("parse_error").to_pylist() == [None] * len(BODIES)


def test_empty_batch():
    batch = pa.RecordBatch.from_arrays([pa.array([], pa.int64()), pa.array([], pa.string())],
                                       names=["page_id", "html"])
    got = list(_parse_batches(iter([batch]), False, ["page_id"]))[0]
    assert got.num_rows == 0
    assert got.column("elements").type == pa.list_(_ARROW_ELEMENT)


def test_large_batches_are_parsed_a_few_bodies_at_a_time():
    bodies = ["<p>x</p>" * 50_000, None, *["<p>y</p>" * 10_000] * 20]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(len(bodies)), pa.int64()), pa.array(bodies, pa.string())], names=["page_id", "html"])
    out = list(_parse_batches(iter([batch]), False, ["page_id"]))
    assert [k for b in out for k in b.column("page_id").to_pylist()] == list(range(len(bodies)))
    assert max(len(pa.concat_arrays([b.column("elements")]).flatten()) for b in out) <= (1 << 20) // len("<p>y</p>")


class _LongWay(_PageTree):
    updatepos, parse_starttag, parse_endtag = HTMLParser.updatepos, HTMLParser.parse_starttag, HTMLParser.parse_endtag


def test_plain_tags_are_read_as_html_parser_reads_them(monkeypatch):
    odd = ["<p id=\"a\" id=\"b\" data-x=\"\">1</p>", "<a href=\"?a=1&amp;b\" title=\"x > y\">2</a >", "<B Class='k'>3</B>", "<i hidden>4</i/>",
           "<title>5 <b>no</b></title>", "<script>if (a <b) \"</p>\"</script>6", "<style><p class=\"x\"></style>", "<br/><img src=\"i\"/>7",
           "<p  id=\"a\"  class=\"b\" >8", "<a href=\"x\"id=\"y\">9</a>", "</nope>10</p", "<p id=\"cut off"]
    for body in [*odd, "".join(odd), "".join(reversed(odd)), *filter(None, BODIES)]:
        trees = _PageTree(True), _LongWay(True)
        for tree in trees:
            tree.feed(body)
            tree.finish()
        assert trees[0].nodes == trees[1].nodes and trees[0].element_tuples() == trees[1].element_tuples()
    slow = []
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: slow.append(i))
    assert len(parse_html("<div class=\"a b\"><p>1</p><a href=\"/x\">2</a></div>" * 9)[1]) == 27
    assert not slow


def test_plain_tags_and_their_text_are_read_in_one_go(monkeypatch):
    page = '<div class="a b"><p>1 &amp; 2<br>3</p> <a href="/x">4 &lt</a>5</div>' * 9
    expected = _LongWay(True)
    expected.feed(page)
    expected.finish()
    turns, one_turn = [], _PageTree.parse_starttag
    monkeypatch.setattr(_PageTree, "parse_starttag", lambda self, i: turns.append(i) or one_turn(self, i))
    nodes, elements = parse_html(page, True)
    assert turns == [0]
    assert nodes == expected.nodes and elements == expected.rows()


def test_small_tables_are_parsed_in_several_tasks_a_core(spark):
    pages = spark.range(100).coalesce(1)
    assert spread_if_small(pages, pages).rdd.getNumPartitions() >= 4 * spark.sparkContext.defaultParallelism
