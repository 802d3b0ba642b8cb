"""Incremental jobs on Structured Streaming.

Each ``run_*`` function starts the stream over a source folder, processes everything
available (``trigger(availableNow=True)``), waits, and returns the current result. Run
again later over the same checkpoint and it resumes where it stopped: the file source's
log of seen files and the state store make every input row count exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.amounts import exact_sum
from tidewater.functions.dates import week_start
from tidewater.operators.changes import column_changes
from tidewater.streaming.common import (compact, latest_view, read_batch, read_batches, use_rocksdb_state,
                                         write_batch)

PAYMENTS_SCHEMA = "id bigint, payment_date timestamp_ntz, card_type string, amount_spent double"
ACCESS_SCHEMA = ("query_id string, user_name string, query_start_time timestamp_ntz, "
                 "base_objects_accessed array<struct<objectName:string,objectDomain:string,"
                 "objectId:bigint>>")
QUERY_LOG_SCHEMA = ("query_id string, user_name string, role_name string, start_time timestamp_ntz, "
                    "end_time timestamp_ntz, execution_status string, warehouse_name string, "
                    "query_text string")
EDITS_SCHEMA = ("edit_id bigint, employee_id bigint, op string, edited_at timestamp_ntz, "
                "dept string, job_title string, city string")


def _run(query_builder, checkpoint: str, name: str) -> None:
    q = (query_builder.option("checkpointLocation", f"{checkpoint}/{name}")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _source(spark: SparkSession, source_dir: str, schema: str, max_files: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(source_dir))


def run_weekly_spend(spark: SparkSession, source_dir: str, state_dir: str,
                     max_files: int = 1000) -> DataFrame:
    """Weekly payment totals kept in state; late payments update their own week."""
    use_rocksdb_state(spark)
    sink = f"{state_dir}/weekly"
    pay = _source(spark, source_dir, PAYMENTS_SCHEMA, max_files)
    weekly = (pay.where(F.col("payment_date").isNotNull())
              .groupBy(week_start("payment_date").alias("week_start"))
              .agg(exact_sum("amount_spent").alias("amount_spent")))
    _run(weekly.writeStream.outputMode("update")
         .foreachBatch(lambda b, i: write_batch(b, sink, i)), state_dir, "weekly_ckpt")
    return latest_view(spark, sink, ["week_start"], "week_start date, amount_spent double")


def run_access_counts(spark: SparkSession, source_dir: str, state_dir: str,
                      max_files: int = 1000) -> DataFrame:
    """Table reads per hour and object; repeated log rows (same query id) count once.

    No watermark: rows arriving days late still count in their own hour, so the dedup
    and count state is kept (in RocksDB) for the life of the stream.
    """
    use_rocksdb_state(spark)
    sink = f"{state_dir}/hourly"
    acc = _source(spark, source_dir, ACCESS_SCHEMA, max_files).dropDuplicates(["query_id"])
    reads = (acc.select(F.date_trunc("hour", "query_start_time").cast("timestamp_ntz").alias("hour"),
                        F.explode("base_objects_accessed").alias("o"))
             .where((F.col("o.objectDomain") == "Table") & F.col("o.objectName").isNotNull())
             .groupBy("hour", F.col("o.objectName").alias("object_name"))
             .agg(F.count(F.lit(1)).alias("reads")))
    _run(reads.writeStream.outputMode("update")
         .foreachBatch(lambda b, i: write_batch(b, sink, i)), state_dir, "hourly_ckpt")
    return latest_view(spark, sink, ["hour", "object_name"],
                       "hour timestamp_ntz, object_name string, reads bigint")


FEED_SCHEMA = ("query_id string, query_start_time timestamp_ntz, base_objects_accessed "
               "array<struct<objectName:string,objectDomain:string,objectId:bigint>>, arrived_at timestamp_ntz")


def run_timely_access_counts(spark: SparkSession, source_dir: str, state_dir: str, lateness_hours: int = 24,
                             max_files: int = 1000) -> DataFrame:
    """Table reads per hour and object of log rows that arrive within ``lateness_hours``.

    Whether a row counts depends on its own two times only, never on how the stream is cut into
    batches. Rows come in the order of their arrival and no earlier than they start, so the
    latest start seen, less the bound, lies before every row that can still count. Spark drops
    the state of ids and hours behind that line: a closed hour's count is final, and the state
    holds the hours within the bound however long the stream runs.
    """
    use_rocksdb_state(spark)
    sink = f"{state_dir}/timely"
    timely = F.col("arrived_at") <= F.col("query_start_time") + F.make_dt_interval(hours=F.lit(lateness_hours))
    rows = (_source(spark, source_dir, FEED_SCHEMA, max_files).where(timely)
            .withColumn("started", F.col("query_start_time").cast("timestamp"))
            .withWatermark("started", f"{lateness_hours} hours").dropDuplicates(["query_id", "started"]))
    reads = (rows.select("started", F.explode("base_objects_accessed").alias("o"))
             .where((F.col("o.objectDomain") == "Table") & F.col("o.objectName").isNotNull())
             .groupBy(F.window("started", "1 hour").alias("w"), F.col("o.objectName").alias("object_name"))
             .agg(F.count(F.lit(1)).alias("reads"))
             .select(F.col("w.start").cast("timestamp_ntz").alias("hour"), "object_name", "reads"))
    _run(reads.writeStream.outputMode("update")
         .foreachBatch(lambda b, i: write_batch(b, sink, i)), state_dir, "timely_ckpt")
    return latest_view(spark, sink, ["hour", "object_name"],
                       "hour timestamp_ntz, object_name string, reads bigint")


QUERY_COLUMNS = ["query_id", "user_name", "role_name", "start_time", "end_time",
                 "execution_status", "warehouse_name", "query_text"]


def run_query_log_dedup(spark: SparkSession, source_dir: str, state_dir: str,
                        max_files: int = 1000) -> DataFrame:
    """Append each logged query once to a table and return it.

    Rows with one query id are copies, so the state holds ids only and a row is written when
    its id first appears; the written table itself is free of repeats.
    """
    use_rocksdb_state(spark)
    sink = f"{state_dir}/queries"
    fresh = _source(spark, source_dir, QUERY_LOG_SCHEMA, max_files).dropDuplicates(["query_id"])
    _run(fresh.writeStream.outputMode("append")
         .foreachBatch(lambda b, i: write_batch(b, sink, i)), state_dir, "queries_ckpt")
    return read_batches(spark, sink, QUERY_LOG_SCHEMA).select(*QUERY_COLUMNS)


TRACKED = ["dept", "job_title", "city"]


def run_employee_change_feed(spark: SparkSession, base: DataFrame, source_dir: str,
                             state_dir: str, max_files: int = 1000,
                             compact_every: int = 10) -> DataFrame:
    """Keep employees' tracked columns current as edits stream in.

    The state store keeps each employee's latest edit by (edited_at, edit_id), so an edit
    arriving after a later-dated one never overrides it. Each batch writes the changed
    employees' new state and the net INSERT/DELETE rows against the state before the
    batch, both under its batch id (a replay of a completed batch writes nothing). Every
    ``compact_every`` batches the state log is compacted so that reading the state before
    a batch does not grow with the number of batches.
    """
    use_rocksdb_state(spark)
    states = f"{state_dir}/states"
    changes = f"{state_dir}/changes"
    start = base.select("employee_id", *TRACKED)
    edits = _source(spark, source_dir, EDITS_SCHEMA, max_files)
    latest = (edits.groupBy("employee_id")
              .agg(F.max_by(F.struct((F.col("op") != "delete").alias("present"), *TRACKED),
                            F.struct("edited_at", "edit_id")).alias("e"))
              .select("employee_id", "e.*"))
    state_schema = "employee_id bigint, present boolean, dept string, job_title string, city string"

    def current(before_batch: int | None = None, only: DataFrame | None = None) -> DataFrame:
        edited = latest_view(spark, states, ["employee_id"], state_schema, before_batch, only)
        known = start if only is None else start.join(only, "employee_id", "left_semi")
        kept = known.join(edited.select("employee_id"), "employee_id", "left_anti")
        return kept.unionByName(edited.where("present").drop("present"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, states, batch_id)
        # The written rows are the batch's state after it; only its employees are looked up before it.
        written = read_batch(spark, states, batch_id)
        before = current(batch_id, written.select("employee_id"))
        after = written.where("present").drop("present")
        write_batch(column_changes(before, after, "employee_id", TRACKED), changes, batch_id)
        if batch_id > 0 and batch_id % compact_every == 0:
            compact(spark, states, ["employee_id"], state_schema, batch_id)

    _run(latest.writeStream.outputMode("update").foreachBatch(handle), state_dir, "edits_ckpt")
    return current()


def change_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The net change rows emitted per batch by ``run_employee_change_feed``."""
    return read_batches(spark, f"{state_dir}/changes")
