"""Jobs that hand the catalog on to others, and that keep its stores in order.

Each takes ``(spark, root)`` like the queries of :mod:`.catalog` and writes its tables to
a fresh folder under the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history
from ..operators import tables as T
from ..operators.pages import unknown_labels as labels_without_field
from ..operators.records import bodies_for
from ..profile import CATALOG, Profile
from ..session import scratch_path, stored, table
from .catalog import DEFAULT_RUN_TS, run_ts_col
from .versions import Versions


def record_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each published record with its links nested in it, as stored for a catalog site."""
    return stored(T.nested_links(table(spark, root, "catalog_records"), table(spark, root, "catalog_links")), "documents")


def record_provenance(spark: SparkSession, root: str) -> DataFrame:
    """The stored page body from which each flat record was extracted."""
    return history.record_sources(table(spark, root, "chunk_records"), table(spark, root, "page_fetches"))


def unknown_labels(spark: SparkSession, root: str, profile: Profile = CATALOG) -> DataFrame:
    """Field labels on stored pages that fill no record field, and how common they are."""
    return labels_without_field(table(spark, root, "page_fetches"), profile)


def publish_feed_run(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Publish the merged chunks together with a feed of single changes; returns the feed
    without the new values, which are stored beside each row."""
    versions = Versions(spark, scratch_path(spark, "feed"))
    versions.start(table(spark, root, "catalog_records"), table(spark, root, "catalog_links"))
    merged = T.dedup_records(table(spark, root, "chunk_records")), T.dedup_links(table(spark, root, "chunk_links"))
    versions.publish(*merged, run_ts_col(run_ts), with_feed=True)
    return versions.feed().select("kind", "id", "url", "op", "changed")


def takedown_run(spark: SparkSession, root: str) -> DataFrame:
    """Remove the titles that the target list names from every stored table; returns how
    many rows of each went and stayed.  Both published tables change in one version."""
    names = ("work_items", "page_fetches", "chunk_records", "chunk_links", "catalog_records", "catalog_links")
    old = {name: table(spark, root, name) for name in names}
    new = T.without_titles(table(spark, root, "rescrape_targets"), *old.values())
    path = scratch_path(spark, "takedown")
    for name in names[:4]:
        new[name].write.parquet(f"{path}/{name}.parquet")
        new[name] = spark.read.parquet(f"{path}/{name}.parquet")
    versions = Versions(spark, f"{path}/published")
    versions.start(old["catalog_records"], old["catalog_links"])
    versions.write(new["catalog_records"], new["catalog_links"])
    new["catalog_records"], new["catalog_links"] = versions.read()
    counts = [(name, old[name].count(), new[name].count()) for name in names]
    return spark.createDataFrame([(name, before - after, after) for name, before, after in counts], "name string, removed bigint, kept bigint")


def page_archive_run(spark: SparkSession, root: str) -> DataFrame:
    """Archive each body once for as long as its page stayed the same; returns the runs.
    The archive holds their html as well, and failed fetches lie beside it."""
    fetches, path = table(spark, root, "page_fetches"), scratch_path(spark, "archive")
    runs = stored(history.unchanged_bodies(fetches), "unchanged-bodies")
    # A replayed fetch is stored several times, so the small rows are told apart before the bodies are joined.
    bodies = bodies_for(runs, fetches).select("page_id", "html")
    bodies.join(runs, "page_id").dropDuplicates(["page_id"]).write.parquet(f"{path}/bodies")
    fetches.where("html IS NULL").select("page_id", "url", "fetched_at").distinct().write.parquet(f"{path}/failed")
    return spark.read.parquet(f"{path}/bodies").select(*runs.columns)
