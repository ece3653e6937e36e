"""Incremental page ingestion with Structured Streaming.

Stored pages arrive as a stream.  Each micro-batch pairs its rows with the
pending manifest items whose href equals the row's url and emits every record
id once, from the first arriving row for any of its urls (smallest page_id),
even when that row holds no body.  Per batch the job writes, in order: the
batch's flat records and links as chunk files, the emitted ids, then the
ledger lines, each under ``batch=<id>`` so that a replayed batch overwrites
its own output.  Ids emitted by earlier batches are read back from the
emitted table, which therefore is the stream's durable state: ids never
expire, so no watermark is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import records as R
from ..operators import tables as T
from ..operators.ordinal import with_ordinal
from ..profile import Profile
from ..session import stored
from ..sources.chunks import write_csv_chunks


def _earlier(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that batches add to; before the first one it is empty."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _emitted_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    done = _earlier(spark, f"{path}/emitted", "id string, batch bigint")
    return done.where(F.col("batch") < batch_id).select("id").distinct()


def process_batch(batch: DataFrame, batch_id: int, pending: DataFrame, path: str, profile: Profile,
                  run_ts: Column, after_chunk: int = 0, turns: DataFrame | None = None) -> None:
    """Emit, extract and record one micro-batch of page rows.  Its chunks are
    numbered after those of earlier batches, or else after ``after_chunk``.  With
    ``turns`` (id, page_id), an id waits for the page it names."""
    spark = batch.sparkSession
    # One row per pending url (an id is a function of its url), so a url
    # listed many times does not multiply the page rows it meets.
    targets = pending.select(F.col("href").alias("url"), "id").distinct()
    # Copies of one page_id are harmless here (the choice below is a minimum
    # and each page is extracted once), so bodies are not shuffled to drop them.
    rows = batch.select("page_id", "url", "html")
    # Only a failure flag travels with the choice, not the body.
    hits = (rows.select("page_id", "url", F.col("html").isNull().alias("failed"))
            .join(targets, "url").join(_emitted_before(spark, path, batch_id), "id", "left_anti"))
    if turns is not None:
        hits = hits.join(turns, ["id", "page_id"], "left_semi")
    first = F.min_by(F.struct("page_id", "url", "failed"), F.col("page_id"))
    chosen = hits.groupBy("id").agg(first.alias("f")).select("id", "f.page_id", "f.url", "f.failed")
    chosen = chosen.withColumn("batch", F.lit(batch_id)).persist()
    emitted = chosen.select("id", "page_id", "url",
                            F.when(F.col("failed"), "fetch_failed").otherwise("").alias("detail_error"), "batch")

    # records: the manifest fields of the first pending item of each emitted id
    item = F.min_by(F.struct("item_pos", "title", "image", "date", "page"), F.col("item_pos"))
    fields = pending.groupBy("id").agg(item.alias("m")).select("id", "m.*")
    work = chosen.join(fields, "id").withColumnRenamed("url", "href")
    facts = R.extracted_pages(R.bodies_for(chosen.where(~F.col("failed")), rows), profile)
    ok = R.ok_records(work.where(~F.col("failed")).drop("failed", "batch"), facts, profile, run_ts)
    bad = R.error_records(work.where(F.col("failed")).drop("failed", "batch", "page_id"), run_ts)
    recs = ok.drop("page_id").unionByName(bad, allowMissingColumns=True)
    ranges = _earlier(spark, f"{path}/chunk_ranges", "last_chunk int, batch bigint")
    last = ranges.where(F.col("batch") < batch_id).agg(F.max("last_chunk")).first()[0] or after_chunk
    recs = with_ordinal(recs, ["item_pos"], "_k")
    slot = F.col("_k") - 1
    recs = recs.withColumns({
        "batch": F.lit(batch_id),
        "chunk": (F.lit(last + 1) + F.floor(slot / T.CHUNK_SIZE)).cast("int"),
        "seq": (slot % T.CHUNK_SIZE + 1).cast("int"),
    }).drop("_k")
    links = R.link_rows_of(recs.select("batch", "chunk", "seq", "id", "links")).select(
        "batch", "chunk", "seq", "link_pos", *T.LINK_COLUMNS)
    write_csv_chunks(recs, links, f"{path}/chunks", partition=("batch",), mode="overwrite")
    end = recs.agg(F.coalesce(F.max("chunk"), F.lit(last)).cast("int").alias("last_chunk")).withColumn("batch", F.lit(batch_id))
    (end.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(f"{path}/chunk_ranges"))
    (emitted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(f"{path}/emitted"))
    (emitted.select("id", "batch").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").json(f"{path}/ledger"))
    chosen.unpersist()


def start_page_stream(pages: DataFrame, items: DataFrame, ledger: DataFrame, path: str, profile: Profile,
                      run_ts: Column, available_now: bool = True, after_chunk: int = 0,
                      stored_pages: DataFrame | None = None) -> StreamingQuery:
    """Start ingesting a streaming DataFrame of page rows (page_id, url, html).

    ``items`` and ``ledger`` are static; output and the checkpoint live under
    ``path``.  With ``available_now`` the query processes what is there and
    stops; a restart resumes from the checkpoint.

    Files may hold the pages in another order than they arrived in.  Where all of
    them are stored already, give their page_id and url as ``stored_pages``: the
    first page of each id is then chosen from these two columns beforehand."""
    pending = stored(R.pending_work(items, ledger), "pending")
    turns = None
    if stored_pages is not None:
        urls = pending.select(F.col("href").alias("url"), "id").distinct()
        turns = stored(stored_pages.select("page_id", "url").join(urls, "url").groupBy("id").agg(F.min("page_id").alias("page_id")), "turns")

    def sink(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, pending, path, profile, run_ts, after_chunk, turns)

    writer = pages.writeStream.foreachBatch(sink).option("checkpointLocation", f"{path}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def emitted_ids(spark: SparkSession, path: str) -> DataFrame:
    """Everything the stream has emitted: id, page_id, url, detail_error."""
    return _earlier(spark, f"{path}/emitted", "id string, page_id bigint, url string, detail_error string").select("id", "page_id", "url", "detail_error")
