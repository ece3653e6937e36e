"""Published versions of the catalog.

The record table and the link table belong together.  A version counts once both
are written and it is entered in the list of complete versions, so readers never
see what a stopped publish left behind.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tables as T
from .runs import publish


class Versions:
    """Versions of one catalog, kept under the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def current(self) -> int | None:
        """The newest complete version, or None."""
        try:
            done = self.spark.read.schema("version int").json(f"{self.path}/complete")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return done.agg(F.max("version")).first()[0]

    def folder(self, version: int) -> str:
        return f"{self.path}/{version}"

    def read(self) -> tuple[DataFrame, DataFrame] | None:
        """Record and link table of the current version; None without one."""
        version = self.current()
        if version is None:
            return None
        return tuple(self.spark.read.parquet(f"{self.folder(version)}/{name}") for name in ("records", "links"))

    def _complete(self, version: int) -> None:
        self.spark.createDataFrame([(version,)], "version int").write.mode("append").json(f"{self.path}/complete")

    def write(self, records: DataFrame, links: DataFrame) -> int:
        """Publish two whole tables as the next version, in place of any unfinished one."""
        version = (self.current() or 0) + 1
        records.write.mode("overwrite").parquet(f"{self.folder(version)}/records")
        links.write.mode("overwrite").parquet(f"{self.folder(version)}/links")
        self._complete(version)
        return version

    def start(self, records: DataFrame, links: DataFrame) -> None:
        """Take over existing tables as version 1."""
        if self.current() is not None:
            raise ValueError(f"{self.path} already holds a published version")
        self.write(records, links)

    def feed(self) -> DataFrame:
        """What the publish of the current version changed, if it was asked for a feed."""
        return self.spark.read.parquet(f"{self.folder(self.current())}/feed")

    def publish(self, merged_records: DataFrame, merged_links: DataFrame, run_ts: Column, with_feed: bool = False) -> DataFrame:
        """Upsert merged chunk rows into the current version, or into empty tables if
        there is none, and publish the result as the next one, in place of any
        unfinished one; returns the report.  ``with_feed`` adds the feed of single
        changes, which readers see together with the version."""
        version = (self.current() or 0) + 1
        target = self.read() or [self.spark.createDataFrame([], schema) for schema in (T.PUBLISHED_RECORDS, T.PUBLISHED_LINKS)]
        records, links, report = publish(*target, merged_records, merged_links, self.folder(version), run_ts)
        if with_feed:
            T.published_changes(target[0], records, target[1], links).write.mode("overwrite").parquet(f"{self.folder(version)}/feed")
        self._complete(version)
        return report
