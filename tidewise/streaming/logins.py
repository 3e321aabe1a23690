"""Login audit run continuously over the request and credential topics.

Both topics are read as streams and merged into one micro-batch stream. Each
batch (in ``foreachBatch``, written idempotently under its batch id):

1. adds its credential changes to the log of all changes, and its requests to
   those that wait;
2. advances the progress of each topic (the largest change time and request
   time seen so far); the watermark is the smaller of the two minus the
   allowed disorder, or the end of time once the input is closed;
3. audits the waiting requests up to the watermark and hands the others on to
   the next batch. Each request is so read and audited once, against the
   credential versions known when it is due, with the segmented as-of join of
   ``operators.joins`` (deletes included); a later change never alters an
   earlier request's message.

From batch to batch go the waiting requests and the recent credentials: each
user's version of a day before the watermark, and all changes since. Only a
batch with a request from before that day reads the log of all changes.

Malformed requests are logged to their own table as they arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import changelog_table
from ..plans import logins as batch_logins
from ..session import work_dir
from ..sources.sinks import to_topic_records
from ..sources.tables import stream_table
from . import runner

DELAY_S = 4 * 3600  # credential changes may come this late, as rows of other streams may
RECENT = dt.timedelta(days=1)


def _merged(requests: DataFrame, changes: DataFrame) -> DataFrame:
    req = requests.select(F.lit("request").alias("kind"), "partition", "offset",
                          F.col("request_time").alias("time"), F.lit(None).cast("string").alias("key"),
                          "value", "_end")
    ch = changes.select(F.lit("change").alias("kind"), "partition", "offset",
                        F.col("change_time").alias("time"), "key", "value",
                        F.lit(False).alias("_end"))
    return req.unionByName(ch)


class AuditBatches:
    """The ``foreachBatch`` function of the continuous login audit, over folder ``work``."""

    def __init__(self, work: str, delay_s: int = DELAY_S):
        self.work = work
        self.delay = dt.timedelta(seconds=delay_s)

    def _read(self, spark: SparkSession, table: str, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{self.work}/{table}/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            self._run(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _run(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        data = batch.where(~F.col("_end"))
        changes = data.where(F.col("kind") == "change").select(
            "partition", "offset", F.col("time").alias("change_time"), "key", "value")
        requests = data.where(F.col("kind") == "request").select(
            "partition", "offset", F.col("time").alias("request_time"), "value")
        changes.write.mode("overwrite").parquet(f"{self.work}/changes/batch_id={batch_id}")
        rejected = batch_logins.validated(requests).where(~F.col("valid")).drop("valid")
        rejected.write.mode("overwrite").parquet(f"{self.work}/rejected/batch_id={batch_id}")

        stats = batch.agg(
            F.max(F.when(~F.col("_end") & (F.col("kind") == "change"), F.col("time"))).alias("mc"),
            F.max(F.when(~F.col("_end") & (F.col("kind") == "request"), F.col("time"))).alias("mr"),
            F.max(F.col("_end").cast("int")).alias("closed")).first()
        prev = self._read(spark, "progress", batch_id - 1).first() if batch_id else None
        mc = max([t for t in (prev and prev.mc, stats.mc) if t is not None], default=None)
        mr = max([t for t in (prev and prev.mr, stats.mr) if t is not None], default=None)
        w_prev = prev.watermark if prev is not None else None
        if stats.closed or (prev is not None and prev.closed):
            wm = runner.END_OF_INPUT
        elif mc is not None and mr is not None:
            wm = min(mc, mr) - self.delay
        else:
            wm = w_prev
        if w_prev is not None and wm is not None and wm < w_prev:
            wm = w_prev
        closed = bool(stats.closed) or bool(prev is not None and prev.closed)
        spark.createDataFrame(
            [(mc, mr, wm, closed)],
            "mc timestamp, mr timestamp, watermark timestamp, closed boolean",
        ).write.mode("overwrite").parquet(f"{self.work}/progress/batch_id={batch_id}")

        recent, waiting = changes, requests
        if prev is not None:
            recent = changes.unionByName(self._read(spark, "recent", batch_id - 1))
            waiting = requests.unionByName(self._read(spark, "waiting", batch_id - 1))
        if wm is None:
            self._hand_on(recent, waiting, batch_id)
            return
        due = waiting.where(F.col("request_time") <= F.lit(wm))
        self._hand_on(self._compact(recent, wm), waiting.where(F.col("request_time") > F.lit(wm)), batch_id)
        known_changes = recent
        if w_prev is not None and not due.where(F.col("request_time") < F.lit(w_prev - RECENT)).isEmpty():
            known_changes = (spark.read.parquet(f"{self.work}/changes")
                             .where(F.col("batch_id") <= batch_id).drop("batch_id"))
        audited = batch_logins.known(batch_logins.with_version(due, known_changes, batch_logins.ASOF_BUCKET_US))
        out = audited.select("partition", "offset", "username",
                             batch_logins.audit_message().alias("message"))
        out.write.mode("overwrite").parquet(f"{self.work}/out/batch_id={batch_id}")
        messages = spark.read.schema(out.schema).parquet(f"{self.work}/out/batch_id={batch_id}")
        (to_topic_records(messages, None, "message", "login-audit").write.mode("overwrite")
         .parquet(f"{self.work}/topic/batch_id={batch_id}"))

    def _hand_on(self, recent: DataFrame, waiting: DataFrame, batch_id: int) -> None:
        recent.write.mode("overwrite").parquet(f"{self.work}/recent/batch_id={batch_id}")
        waiting.write.mode("overwrite").parquet(f"{self.work}/waiting/batch_id={batch_id}")

    @staticmethod
    def _compact(changes: DataFrame, watermark: dt.datetime) -> DataFrame:
        """Changes of the day before the watermark and later, and each user's last one before them."""
        old = F.col("change_time") < F.lit(watermark - RECENT)
        columns = ["partition", "offset", "change_time", "key", "value"]
        before = changelog_table(changes.where(old), ["key"], ["change_time", "offset", "partition"],
                                 ["value", "change_time", "offset", "partition"], keep_deletes=True)
        return changes.where(~old).select(columns).unionByName(before.select(columns))


def streaming_login_audit(spark: SparkSession, data_dir: str, work: str | None = None,
                          close: bool = True, delay_s: int = DELAY_S) -> DataFrame:
    """Audit requests continuously against the credential changelog as it changes.

    Processes what both topics hold and stops; with ``close`` the input is
    complete and every pending request is audited. Run again with the same
    ``work`` folder, the job resumes from its checkpoint. Returns partition,
    offset, username and message of every audited request. Each batch also
    writes its messages as topic records with a null key to ``work/topic``.
    """
    work = work or work_dir(spark, "streaming_login_audit")
    reqs = runner.BoundedStream(spark, data_dir, "login_requests", f"{work}/requests_in")
    changes = stream_table(spark, data_dir, "credential_changes")
    merged = _merged(reqs.df, changes)
    if close:
        reqs.finish(["request_time"])
    q = (merged.writeStream.foreachBatch(AuditBatches(work, delay_s))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")
    return spark.read.parquet(f"{work}/out").drop("batch_id")


STREAMING_LOGIN_AUDIT_SQL = (
    'SELECT partition, "offset", username, message FROM ('
    + batch_logins.LOGIN_AUDIT_SQL + ")")
