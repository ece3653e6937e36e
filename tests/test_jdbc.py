"""The merge into a database, run on in-memory tables without a server."""

from __future__ import annotations

import duckdb

from pagesift.operators.tables import LINK_VALUES
from pagesift.sources.jdbc import create_statements, merge_statement


def test_merge_overwrites_and_inserts():
    con = duckdb.connect()
    columns = "movie_id TEXT, url TEXT, quality_group TEXT, resolution TEXT, size TEXT, label TEXT"
    con.sql(f"CREATE TABLE links ({columns}, UNIQUE (movie_id, url))")
    con.sql(f"CREATE TABLE staged ({columns})")
    con.sql("INSERT INTO links VALUES ('a', 'u', 'g', 'r', 's', 'old'), ('b', 'u', 'g', 'r', 's', 'stays')")
    con.sql("INSERT INTO staged VALUES ('a', 'u', NULL, 'r', 's', 'new'), ('c', 'u', 'g', 'r', 's', 'added')")
    for _ in range(2):
        con.sql(merge_statement("links", "staged", ("movie_id", "url"), LINK_VALUES))
        assert con.sql("SELECT movie_id, quality_group, label FROM links ORDER BY 1").fetchall() == [
            ("a", None, "new"), ("b", "g", "stays"), ("c", "g", "added")]


def test_tables_have_the_keys_of_the_merges():
    records, links = create_statements("r", "l")
    assert "id TEXT PRIMARY KEY" in records and "page INTEGER" in records and "genres JSONB" in records
    assert "UNIQUE (movie_id, url)" in links and "REFERENCES r " in links
