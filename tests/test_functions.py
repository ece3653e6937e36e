"""Column functions on their documented cases, plus idempotence laws."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagesift.functions import (
    absolute_url,
    clean_text,
    clean_url,
    iso_timestamp,
    label_resolution,
    label_size,
    parse_iso_timestamp,
    pipe_join,
    pipe_to_array,
    safe_int,
    split_list,
    url_slug,
)


def apply(spark, fn, values, ddl="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    got = apply(spark, clean_text, ["  a\tb\r\n c ", "\xa0a\xa0b\xa0", "a\x00b\x85c", "é", None, 'q "x"'])
    assert got == ["a b c", "a\xa0b", "a b c", "\xe9", "", 'q "x"']


def test_clean_url(spark):
    assert apply(spark, clean_url, [" https://a.example/x\n/y z ", None]) == ["https://a.example/x/y z", ""]


def test_url_slug(spark):
    got = apply(spark, url_slug, ["https://a.example/x/12-foo.html", "https://a.example/x/12-foo//",
                                  "https://a.example/a.HTML", "https://a.example/a.html?p=2",
                                  "https://a.example/.html", "https://a.example/b.htm\n", None])
    assert got == ["12-foo", "12-foo", "a.HTML", "a.html?p=2", "", "b\n", None]


def test_absolute_url(spark):
    got = apply(spark, lambda c: absolute_url(c, "https://base.example"), ["//a.example/i", "/i", "i.jpg", "", None])
    assert got == ["https://a.example/i", "https://base.example/i", "i.jpg", "", ""]


def test_lists(spark):
    assert apply(spark, split_list, ["Drama, Sci-Fi/War|Drama, "]) == [["Drama", "Sci-Fi", "War", "Drama"]]
    assert apply(spark, pipe_join, [["a", "", None, "b"], ["a", " ", "b"], []], "array<string>") == ["a|b", "a||b", ""]
    assert apply(spark, pipe_to_array, ["a| b ||c", "A, B", " ", None]) == [["a", "b", "c"], ["A, B"], [], []]


def test_label_tokens(spark):
    assert apply(spark, label_resolution, ["Get 1080p [1.4 GB]", "4k 700mb", "720P", "x1080p", None]) == [
        "1080p", "4k", "", "", ""]
    assert apply(spark, label_size, ["Get 1080p [1.4 GB]", "1,200 MB", "5 Mbps", "700 mb", None]) == [
        "1.4GB", "200MB", "5Mb", "700mb", ""]


def test_safe_int(spark):
    assert apply(spark, safe_int, [" 7 ", "+5", "007", "3.0", "None", "", None, "1e3", "9999999999", "1 2"]) == [
        7, 5, 7, None, None, None, None, None, None, None]


def test_iso_round_trip(spark):
    df = spark.createDataFrame([("2024-01-02T05:04:05+02:00",), ("2024-01-02T03:04:05.123456",), ("",), ("x",)],
                               "v string")
    out = df.select(iso_timestamp(parse_iso_timestamp("v")).alias("t")).collect()
    assert [r["t"] for r in out] == ["2024-01-02T03:04:05.000000+00:00", "2024-01-02T03:04:05.123456+00:00",
                                     None, None]
    again = spark.createDataFrame([(out[0]["t"],)], "v string").select(parse_iso_timestamp("v").alias("t")).first()
    assert again["t"] == dt.datetime(2024, 1, 2, 3, 4, 5)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \t\n\x00\x85\xa0é|,/:")), max_size=12),
                min_size=1, max_size=8))
def test_cleaning_is_idempotent(spark, values):
    once = apply(spark, clean_text, values)
    assert apply(spark, clean_text, once) == once
    for v in once:
        assert "  " not in v and v == v.strip()
    urls = apply(spark, clean_url, values)
    assert apply(spark, clean_url, urls) == urls
