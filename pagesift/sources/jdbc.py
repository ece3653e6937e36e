"""Load published tables into a relational database through JDBC.

Spark's JDBC writer has no upsert mode, so each table is bulk-written into a
staging table of its own name in batches of ``batch_size`` rows and then merged into the
target with one set-based statement run inside the database (PostgreSQL
dialect: ``INSERT ... ON CONFLICT``).  Records are loaded before links.
Connection settings and table names come from the caller; there is no default.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.tables import LINK_VALUES, LIST_COLUMNS, TYPED_RECORD_VALUES

LISTS = tuple(LIST_COLUMNS.values())
DATABASE_TYPES = {"page": "INTEGER", "scraped_at": "TIMESTAMPTZ"} | dict.fromkeys(LISTS, "JSONB DEFAULT '[]'")


def create_statements(records_table: str, links_table: str) -> list[str]:
    """Both target tables, with the keys that the merges rely on."""
    values = [f"{c} {DATABASE_TYPES.get(c, 'TEXT')}" for c in TYPED_RECORD_VALUES]
    record = ["id TEXT PRIMARY KEY", *values, "inserted_at TIMESTAMPTZ DEFAULT now()"]
    link = ["id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY", f"movie_id TEXT NOT NULL REFERENCES {records_table} ON DELETE CASCADE",
            *[f"{c} TEXT" for c in LINK_VALUES], "url TEXT", "UNIQUE (movie_id, url)"]
    return [f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)})" for name, columns in ((records_table, record), (links_table, link))]


def merge_statement(table: str, staging: str, keys: tuple[str, ...], values: tuple[str, ...]) -> str:
    """Insert the staged rows; where the key is there already, overwrite all values."""
    columns = (*keys, *values)
    staged = [f"CAST({c} AS JSONB)" if c in LISTS else c for c in columns]
    return (f"INSERT INTO {table} ({', '.join(columns)}) SELECT {', '.join(staged)} FROM {staging} WHERE true "
            f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {', '.join(f'{c} = EXCLUDED.{c}' for c in values)}")


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    """Run the statements in one transaction."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    finally:
        conn.close()


def jdbc_sink(records: DataFrame, links: DataFrame, url: str, properties: dict[str, str], records_table: str,
              links_table: str, batch_size: int = 1000) -> None:
    """Upsert the record table, then the link table, into the database."""
    spark = records.sparkSession
    _execute(spark, url, properties, create_statements(records_table, links_table))
    listed = records.withColumns({c: F.to_json(c) for c in LISTS})
    for df, table, keys, values in ((listed, records_table, ("id",), TYPED_RECORD_VALUES), (links, links_table, ("movie_id", "url"), LINK_VALUES)):
        staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
        df.select(*keys, *values).write.option("batchsize", batch_size).jdbc(url, staging, properties=properties)
        _execute(spark, url, properties, [merge_statement(table, staging, keys, values), f"DROP TABLE {staging}"])


def links_per_record(spark: SparkSession, url: str, properties: dict[str, str], records_table: str, links_table: str) -> DataFrame:
    """Read back (id, links): link rows per loaded record."""
    loaded = (f"(SELECT r.id, count(l.id) AS links FROM {records_table} r LEFT JOIN {links_table} l ON l.movie_id = r.id "
              "GROUP BY r.id) AS loaded")
    return spark.read.jdbc(url, loaded, properties=properties)
