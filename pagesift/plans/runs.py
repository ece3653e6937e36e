"""Resumable extraction runs, consolidation and publishing.

A :class:`ChunkStore` is a folder of committed runs.  Each run writes, in
order, its record chunks, its link chunks, its ledger lines and finally a
commit marker, all under ``run=<n>`` partitions.  Readers only see committed
runs, so a run that stops half way is invisible: the next run gets the same
number, overwrites the partial output, and nothing is lost or repeated.  Chunk
tables and a ledger that predate the store can be adopted as its base.

Small runs that follow each other can be carried out side by side: each has its own
partitions, and one marker commits them all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import records as R
from ..operators import reports as A
from ..operators import tables as T
from ..operators.ordinal import with_ordinal
from ..profile import Profile
from ..session import stored
from ..sources.chunks import LEDGER_SCHEMA, append_ledger, read_csv_chunks, validate_manifest, write_csv_chunks


@dataclass
class ChunkStore:
    """Chunk files, ledger and merged tables of one extraction target."""

    spark: SparkSession
    path: str
    base_records: DataFrame | None = None
    base_links: DataFrame | None = None
    base_ledger: DataFrame | None = None

    # -- committed state ------------------------------------------------------------
    def _committed(self) -> DataFrame:
        try:
            markers = self.spark.read.schema("first int, run int").parquet(f"{self.path}/commits")
            return markers.select(F.explode(F.sequence(F.coalesce("first", "run"), "run")).alias("run")).distinct()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
                return self.spark.createDataFrame([], "run int")
            raise

    def committed_runs(self) -> list[int]:
        return sorted(r["run"] for r in self._committed().collect())

    def next_run(self) -> int:
        runs = self.committed_runs()
        return (runs[-1] + 1) if runs else 1

    def _stored(self, kind: str) -> DataFrame | None:
        if not self.committed_runs():
            return None
        rows = read_csv_chunks(self.spark, f"{self.path}/chunks", kind, ("run",))
        return rows.join(F.broadcast(self._committed()), "run", "left_semi").drop("run")

    def records(self) -> DataFrame:
        """All flat record rows: base chunks, then committed runs."""
        return self._union(self.base_records, self._stored("records"), T.RECORD_COLUMNS, ("chunk", "seq"))

    def links(self) -> DataFrame:
        return self._union(self.base_links, self._stored("links"), T.LINK_COLUMNS, ("chunk", "seq", "link_pos"))

    def _union(self, base, stored, columns, keys) -> DataFrame:
        cols = [*columns, *keys]
        parts = [p.select(*cols) for p in (base, stored) if p is not None]
        if not parts:
            schema = ", ".join(f"{c} string" for c in columns) + ", " + ", ".join(f"{k} int" for k in keys)
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def ledger(self) -> DataFrame:
        """Finished ids: the base ledger plus the lines of committed runs."""
        parts = []
        if self.base_ledger is not None:
            parts.append(self.base_ledger.select("id"))
        if self.committed_runs():
            lines = self.spark.read.schema(LEDGER_SCHEMA).json(f"{self.path}/ledger")
            lines = lines.join(F.broadcast(self._committed()), "run", "left_semi")
            parts.append(lines.select("id"))
        if not parts:
            return self.spark.createDataFrame([], "id string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.distinct()

    # -- writing --------------------------------------------------------------------
    def commit(self, runs: range) -> None:
        """Commit consecutive runs, all or none, by a marker under the last one's number."""
        (self.spark.createDataFrame([(runs[0], runs[-1], "committed")], "first int, run int, state string").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(f"{self.path}/commits"))

    # -- merged tables --------------------------------------------------------------
    # The first row of an id (or link URL) wins, and later runs only have later rows.
    # So a run adds the rows whose keys are new and leaves all others alone; run 0 is the base.
    def _last_merged(self) -> int:
        try:
            done = self.spark.read.schema("run int").json(f"{self.path}/merged/complete")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1
        return done.agg(F.max("run")).first()[0]

    def _merged(self, kind: str, last: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/merged/{kind}").where(F.col("run") <= last).drop("run")

    def _run_rows(self, kind: str, runs: range) -> DataFrame:
        columns, keys = (T.RECORD_COLUMNS, ("chunk", "seq")) if kind == "records" else (T.LINK_COLUMNS, ("chunk", "seq", "link_pos"))
        if runs[0] == 0:
            return self._union(self.base_records if kind == "records" else self.base_links, None, columns, keys)
        rows = read_csv_chunks(self.spark, f"{self.path}/chunks", kind, ("run",))
        return rows.where(F.col("run").between(runs[0], runs[-1])).select(*columns, *keys, "run")

    def consolidate(self) -> DataFrame:
        """Bring the merged record and link tables up to date; report their sizes."""
        last, newest = self._last_merged(), max(self.committed_runs(), default=0)
        for runs in (range(last + 1, 1), range(max(last, 0) + 1, newest + 1)):
            if not runs:
                continue
            for kind, key, merge in (("records", "id", T.dedup_records), ("links", "url", T.dedup_links)):
                new, path = merge(self._run_rows(kind, runs)), f"{self.path}/merged/{kind}"
                if runs[0] == 0:
                    new.write.mode("overwrite").parquet(f"{path}/run=0")
                    continue
                blank = F.coalesce(F.col(key), F.lit("")) == ""
                known = self._merged(kind, runs[0] - 1).select(key)
                new = new.where(~blank).join(known, key, "left_anti").select(*new.columns).unionByName(new.where(blank))
                (new.repartitionByRange("run", "chunk", "seq").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("run").parquet(path))
            self.spark.createDataFrame([(runs[-1],)], "run int").coalesce(1).write.mode("append").json(f"{self.path}/merged/complete")
        sizes = [table.agg(F.count("*").alias("rows")).select(F.lit(kind).alias("kind"), "rows")
                 for kind, table in zip(("records", "links"), self.merged())]
        return sizes[0].unionByName(sizes[1])

    def merged(self) -> tuple[DataFrame, DataFrame]:
        last = self._last_merged()
        return self._merged("records", last), self._merged("links", last)


RUN_REPORT = "pending bigint, ok bigint, err bigint, skip bigint"


def _run_counts(records: DataFrame) -> DataFrame:
    e = F.col("detail_error")
    return records.groupBy("run").agg(
        F.count("*").alias("pending"),
        F.count_if(e == "").alias("ok"),
        F.count_if((e != "") & ~e.contains("skipped")).alias("err"),
        F.count_if(e.contains("skipped")).alias("skip"),
        F.count_if(e == "fetch_failed").alias("fetch_failed"),
    )


def _carry_out(store: ChunkStore, work: DataFrame, runs: range, fetches: DataFrame, profile: Profile, run_ts: Column) -> DataFrame:
    """Carry out consecutive runs side by side: extract, append chunks, append the ledger
    after the data, commit and consolidate.  ``work`` is stored and names the ``run`` of
    each item; later runs have later items.  Returns the counts of each run's written records."""
    slots = T.chunk_assign(work.select("item_pos"), T.chunk_start(store.records()))
    attached = work if "status" in work.columns else R.attach_pages(work, fetches)
    recs = stored(R.records_for(attached, fetches, profile, run_ts).join(slots, "item_pos"), "run-records")
    links = R.link_rows_of(recs.select("run", "chunk", "seq", "id", "links")).select(
        "run", "chunk", "seq", "link_pos", *T.LINK_COLUMNS)
    write_csv_chunks(recs, links, f"{store.path}/chunks", partition=("run",), mode="overwrite")
    append_ledger(recs.select("run", "id"), f"{store.path}/ledger")
    store.commit(runs)
    store.consolidate()
    written = read_csv_chunks(store.spark, f"{store.path}/chunks", "records", ("run",))
    return _run_counts(written.where(F.col("run").between(runs[0], runs[-1])))


def extraction_run(store: ChunkStore, work: DataFrame, fetches: DataFrame, profile: Profile,
                   run_ts: Column, limit: int | None = None) -> DataFrame:
    """One run over ``work`` (items with item_pos, href, id and manifest
    fields, with their pages if these are chosen already).  With ``limit`` only the first
    items by item_pos run.  Returns the run's (pending, ok, err, skip) as a one-row DataFrame."""
    spark = store.spark
    if limit is not None:
        work = with_ordinal(work, ["item_pos"], "_k").where(F.col("_k") <= limit).drop("_k")
    run = store.next_run()
    work = stored(work.withColumn("run", F.lit(run)), "work")
    if work.limit(1).count() == 0:
        store.consolidate()
        return spark.createDataFrame([(0, 0, 0, 0)], RUN_REPORT)
    report = _carry_out(store, work, range(run, run + 1), fetches, profile, run_ts)
    return spark.createDataFrame(report.select("pending", "ok", "err", "skip").collect(), RUN_REPORT)


def detail_ingest(store: ChunkStore, items: DataFrame, fetches: DataFrame, profile: Profile,
                  run_ts: Column, limit: int | None = None) -> DataFrame:
    """Resumable run over the manifest: items with an href that the ledger has
    not finished (repeats kept).  Items without a usable href are written to
    ``rejected_items`` with the reason."""
    usable, rejected = validate_manifest(items)
    rejected.write.mode("overwrite").parquet(f"{store.path}/rejected_items")
    work = R.pending_work(usable, store.ledger())
    return extraction_run(store, work, fetches, profile, run_ts, limit)


def targeted_reprocess(store: ChunkStore, targets: DataFrame, fetches: DataFrame, profile: Profile,
                       run_ts: Column) -> tuple[DataFrame, bool]:
    """Run over a target list, ignoring the ledger.  Returns the report and
    whether the list may be retired (nothing was skipped)."""
    usable, rejected = validate_manifest(targets)
    rejected.write.mode("overwrite").parquet(f"{store.path}/rejected_items")
    work = R.targeted_work(usable)
    report = extraction_run(store, work, fetches, profile, run_ts)
    retire = report.first()["skip"] == 0
    if retire:
        (store.spark.createDataFrame([("retired",)], "state string").write.mode("overwrite")
         .json(f"{store.path}/targets_retired"))
    return report, retire


def budgeted_runs(pending: DataFrame, budget: int, most: int, tries: int = 10) -> DataFrame:
    """Divide the first ``pending`` items by item_pos into at most ``most`` runs of
    ``budget`` items: the items that these handle, with their ``run`` (from 0).

    A run leaves out the ids that an earlier one handles, so where it ends depends on where
    those before it do.  All ends are guessed at first, then counted anew from the items
    that the last guess leaves.  Each count sets at least one more end right; runs whose
    ends still move after ``tries`` counts are left for later."""
    numbered = with_ordinal(pending, ["item_pos"], "_k").where(F.col("_k") <= most * budget)
    repeated = numbered.groupBy("id").agg(F.min("_k").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    items = stored(numbered.join(repeated, "id", "left").withColumn("_first", F.coalesce("_first", "_k")), "runs")

    def handled(ends: list[int]) -> DataFrame:
        @F.arrow_udf("int")
        def run_of(places: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(ends, places.to_numpy(zero_copy_only=False)), pa.int32())
        return items.withColumns({"run": run_of("_k"), "_earliest": run_of("_first")}).where("run = _earliest")

    total = items.count()
    ends = [*range(budget, total + 1, budget)]
    for _ in range(tries):
        full = with_ordinal(handled(ends).select("_k"), ["_k"], "_n").where(F.col("_n") % budget == 0)
        guess, ends = ends, sorted(r["_k"] for r in full.select("_k").collect())
        if ends == guess:
            break
    runs = handled(ends)
    if ends != guess or total == most * budget:  # what follows the last right end isn't a run yet
        right = next((k for k, pair in enumerate(zip(guess, ends)) if pair[0] != pair[1]), min(len(guess), len(ends)))
        runs = runs.where(F.col("run") < right)
    return runs.drop("_k", "_first", "_earliest")


def resume_until_complete(store: ChunkStore, items: DataFrame, fetches: DataFrame, profile: Profile,
                          run_ts: Column, budget: int = 2000) -> DataFrame:
    """Repeat budget-limited runs until nothing is pending; one report row per
    run: run_no, handled, ok and fetch_failed.

    Each time, three times as many runs as are done already, or the first 16, are carried
    out side by side, so the pages and earlier chunks are read a few times and not once a run."""
    spark = store.spark
    rows: list[tuple] = []
    before = None
    attached = stored(R.attach_pages(R.pending_work(items, store.ledger()), fetches), "pages-of-pending")  # chosen once for all runs
    while True:
        pending = attached.join(store.ledger(), "id", "left_anti")
        left = pending.count()
        if left == 0:
            break
        if before is not None and left >= before:
            raise RuntimeError("a run finished no pending item: its ids did not reach the ledger")
        before = left
        first = store.next_run()
        runs = budgeted_runs(pending, budget, max(16, 3 * len(rows)))
        work = stored(runs.withColumn("run", F.col("run") + first), "work")
        last = work.agg(F.max("run")).first()[0]
        counts = _carry_out(store, work, range(first, last + 1), fetches, profile, run_ts).orderBy("run").collect()
        rows += [(len(rows) + k, r["pending"], r["ok"], r["fetch_failed"]) for k, r in enumerate(counts, 1)]
    return spark.createDataFrame(rows, "run_no int, handled bigint, ok bigint, fetch_failed bigint")


def publish(records_target: DataFrame, links_target: DataFrame, merged_records: DataFrame,
            merged_links: DataFrame, out: str, run_ts: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Upsert merged chunk rows into the published tables and write both as a
    new version under ``out`` (records first, links second, marker last).

    Record rows with an empty id, and links without a URL, without a record or
    with a URL their record already has, go to ``rejected_records`` and
    ``rejected_links`` with the reason.  Returns
    (records, links, verification report) read back from the new version."""
    source = T.typed_records(merged_records).where(F.col("id") != "").drop("chunk", "seq")
    dupes = source.groupBy("id").count().where("count > 1").limit(1).count()
    if dupes:
        raise ValueError("source records break the id key; nothing was written")
    new_records = T.upsert_records(records_target, source, run_ts)
    new_records.write.mode("overwrite").parquet(f"{out}/records")
    published = records_target.sparkSession.read.parquet(f"{out}/records")
    merged_records.where(F.coalesce("id", F.lit("")) == "").withColumn("reason", F.lit("empty id")).write.mode(
        "overwrite").parquet(f"{out}/rejected_records")
    typed = T.typed_links(merged_links)
    known = typed.join(published.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    kept, place = T.unique_links(known), ["chunk", "seq", "link_pos"]
    blank = merged_links.join(typed, place, "left_anti").withColumn("reason", F.lit("blank url"))
    orphans = typed.join(published, typed["movie_id"] == published["id"], "left_anti").withColumn("reason", F.lit("no record"))
    repeated = known.join(kept, place, "left_anti").withColumn("reason", F.lit("repeated url"))
    blank.unionByName(orphans).unionByName(repeated).write.mode("overwrite").parquet(f"{out}/rejected_links")
    T.upsert_links(links_target, kept).write.mode("overwrite").parquet(f"{out}/links")
    spark = records_target.sparkSession
    spark.createDataFrame([("published",)], "state string").write.mode("overwrite").json(f"{out}/_published")
    new_links = spark.read.parquet(f"{out}/links")
    return published, new_links, A.verify_report(published, new_links)
