"""Jobs that find and mend what failed runs left behind.

Each takes ``(spark, root)`` like the queries of :mod:`.catalog`, writes its
tables to a fresh folder under the shared scratch folder and returns a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_url, strip, url_slug
from ..operators import tables as T
from ..session import scratch_path, stored, table
from ..sources.chunks import append_ledger
from .catalog import DEFAULT_RUN_TS, run_ts_col
from .versions import Versions

PLACE = ["chunk", "seq", "link_pos"]
REJECT_KEYS = {"item_pos": "bigint", "chunk": "int", "seq": "int", "link_pos": "int"}


def load_rejects_run(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest item, record row and link row that isn't loaded, with the
    first reason that fits.  The whole rows are written to a quarantine, one table
    for each kind; with the loaded rows they add up to the input."""
    items, records = table(spark, root, "work_items"), table(spark, root, "chunk_records")
    links, published = table(spark, root, "chunk_links"), table(spark, root, "catalog_records")
    because = lambda df, reason: df.withColumn("reason", F.lit(reason))

    no_href = because(items.where(F.coalesce(clean_url("href"), F.lit("")) == ""), "no_href")
    first = T.dedup_records(records).select("chunk", "seq")
    bad_records = because(records.where("id = ''"), "empty_id").unionByName(
        because(records.join(first, ["chunk", "seq"], "left_anti"), "repeated_id"))

    blank = F.coalesce(strip(F.col("url")), F.lit("")) == ""
    named = links.where(~blank)
    kept = T.dedup_links(named)
    orphans = T.orphan_links(kept, records, published)
    owned = kept.join(orphans.select(*PLACE), PLACE, "left_anti")
    loaded = T.unique_links(T.typed_links(owned)).select(*PLACE)
    bad_links = (because(links.where(blank), "blank_url")
                 .unionByName(because(named.join(kept.select(*PLACE), PLACE, "left_anti"), "repeated_url"))
                 .unionByName(because(orphans, "orphan"))
                 .unionByName(because(owned.join(loaded, PLACE, "left_anti"), "repeated_pair")))

    report = None
    for kind, rows in (("item", no_href), ("record", bad_records), ("link", bad_links)):
        rows = stored(rows, f"rejected-{kind}s")
        keys = [(F.col(k) if k in rows.columns else F.lit(None)).cast(t).alias(k) for k, t in REJECT_KEYS.items()]
        part = rows.select(F.lit(kind).alias("kind"), *keys, "reason")
        report = part if report is None else report.unionByName(part)
    return report


def ledger_repair_run(spark: SparkSession, root: str) -> DataFrame:
    """Ids that the ledger calls finished though their data is lost, and ids with
    data that it lacks; ``listed`` says whether the manifest still names the id.  A
    repaired ledger is written beside the old one, which stays as it is."""
    ids = lambda name: table(spark, root, name).select("id").distinct()
    ledger, extracted = ids("done_ledger"), ids("chunk_records").where("id != ''")
    lost = ledger.where("id != ''").join(extracted.unionByName(ids("catalog_records")), "id", "left_anti")
    unlogged = extracted.join(ledger, "id", "left_anti")
    append_ledger(ledger.join(lost, "id", "left_anti").unionByName(unlogged), f"{scratch_path(spark, 'repaired')}/ledger")
    slugs = table(spark, root, "work_items").select(url_slug("href").alias("id"), F.lit(True).alias("listed")).distinct()
    return (lost.withColumn("state", F.lit("lost")).unionByName(unlogged.withColumn("state", F.lit("unlogged")))
            .join(slugs, "id", "left").select("id", "state", F.coalesce("listed", F.lit(False)).alias("listed")))


def publish_recovered_run(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Publish the chunks, with the last successful redo of each record whose first
    row failed in place of that row; returns the recovered ids."""
    records, links = table(spark, root, "chunk_records"), table(spark, root, "chunk_links")
    row, place, good = F.struct(*records.columns), F.struct("chunk", "seq"), F.col("detail_error") == ""
    runs = stored(records.where("id != ''").groupBy("id").agg(
        F.min_by(row, place).alias("first"),
        F.max_by(F.when(good, row), F.when(good, place)).alias("redo"))
        .withColumn("recovered", F.col("redo").isNotNull() & ~F.col("first.detail_error").eqNullSafe("")), "redone-records")

    merged = (runs.select(F.when(F.col("recovered"), F.col("redo")).otherwise(F.col("first")).alias("r")).select("r.*")
              .unionByName(records.where("id = ''")))
    versions = Versions(spark, scratch_path(spark, "recovered"))
    versions.start(table(spark, root, "catalog_records"), table(spark, root, "catalog_links"))
    versions.publish(merged, T.dedup_links(links), run_ts_col(run_ts))

    counts = T.typed_links(links).groupBy("chunk", "seq").agg(F.countDistinct("url").alias("links"))
    return (runs.where("recovered").select("id", F.col("first.detail_error").alias("error"), "redo.chunk", "redo.seq")
            .join(counts, ["chunk", "seq"], "left")
            .select("id", "error", "chunk", "seq", F.coalesce("links", F.lit(0)).cast("bigint").alias("links")))
