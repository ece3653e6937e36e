"""A link table that follows the pages of a site as they arrive.

Each micro-batch keeps the newest body of each page among its rows, extracts that
body's links and writes them as the page's state: one row per page, under the number
of the batch.  A page's links are those of its newest state, so late bodies lose by
themselves, a body without links clears its page, and a batch never reads what
earlier ones wrote.  From time to time the states are merged, which keeps reading cheap,
but ever more rarely, so that merging takes no more than its share of all the work.  A batch counts once it is entered in the list of complete ones; a repeated
batch replaces its own files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import records as R
from ..operators.html import parse_pages
from ..operators.pages import link_rows, links_of, once_per_page
from ..profile import Profile

STATE = f"url string, page_id bigint, fetched_at timestamp, links array<{R.LINK_STRUCT}>"


def page_states(pages: DataFrame, profile: Profile) -> DataFrame:
    """The newest body of each page in ``pages`` (page_id, url, html, fetched_at) with its links."""
    newest = R.stored_bodies(pages).select("page_id", "fetched_at")
    found = once_per_page(links_of(parse_pages(R.bodies_for(newest, pages)), profile))
    links = F.coalesce("links", F.array()).cast(f"array<{R.LINK_STRUCT}>")
    return found.join(newest, "page_id").select("url", "page_id", "fetched_at", links.alias("links"))


class LiveLinks:
    """The link table kept under the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 20):
        self.spark, self.path, self.merge_every = spark, path, merge_every

    def _complete(self) -> tuple[int, int]:
        """The newest complete batch and the newest one up to which states are merged; -1 for none."""
        try:
            done = self.spark.read.schema("batch long, merged long").json(f"{self.path}/complete")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, -1
        return tuple(done.agg(F.coalesce(F.max("batch"), F.lit(-1)), F.coalesce(F.max("merged"), F.lit(-1))).first())

    def _states(self, merged: int, last: int) -> DataFrame:
        """The newest state of each page after batch ``last``."""
        folders = [f"{self.path}/merged/{merged}"] * (merged >= 0) + [f"{self.path}/batches/{k}" for k in range(merged + 1, last + 1)]
        if not folders:
            return self.spark.createDataFrame([], STATE)
        states = self.spark.read.schema(STATE).parquet(*folders)
        newest = F.max_by(F.struct("page_id", "fetched_at", "links"), F.struct("fetched_at", "page_id"))
        return states.groupBy("url").agg(newest.alias("s")).select("url", "s.*")

    def _merge_due(self, batch: int, merged: int) -> bool:
        """Whether as many batches came since the last merge as went into it, and enough to be worth it."""
        return batch - merged >= max(self.merge_every, merged)

    def add(self, pages: DataFrame, batch: int, profile: Profile) -> None:
        """Take in the pages of one batch; the same batch again changes nothing."""
        last, merged = self._complete()
        if batch <= last:
            return
        page_states(pages, profile).write.mode("overwrite").parquet(f"{self.path}/batches/{batch}")
        if self._merge_due(batch, merged):
            self._states(merged, batch).write.mode("overwrite").parquet(f"{self.path}/merged/{batch}")
            merged = batch
        self.spark.createDataFrame([(batch, merged)], "batch long, merged long").coalesce(1).write.mode("append").json(f"{self.path}/complete")

    def read(self) -> DataFrame:
        """One row per link of each page's current body."""
        last, merged = self._complete()
        return link_rows(self._states(merged, last).drop("fetched_at")).select(
            "page_url", "url", "page_id", "link_pos", "movie_id", "quality_group", "resolution", "size", "label")

    def follow(self, pages: DataFrame, profile: Profile, available_now: bool = True) -> StreamingQuery:
        """Follow a stream of pages; a restart goes on where the last run stopped.  With
        ``available_now`` the query takes in what is there and ends."""
        writer = pages.writeStream.foreachBatch(lambda batch, number: self.add(batch, number, profile))
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
