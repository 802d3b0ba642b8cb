"""A change log of staff records, one set of net changes per delivery of edits.

Each delivery brings edits made at any time before it, some of them again. The log tells what a
delivery changed: rows leave with DELETE and come with INSERT, so applying all of it in order to
the first state gives the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.streaming.common import compact, latest_view, read_batches, write_batch
from tidewater.streaming.jobs import EDITS_SCHEMA, TRACKED, _run

DELIVERED_EDITS = f"{EDITS_SCHEMA}, delivery_date date"
CHANGES = ("delivery_date date, employee_id bigint, dept string, job_title string, city string, action string, "
           "is_update boolean")
_STATE = ("employee_id bigint, e struct<edited_at: timestamp_ntz, edit_id: bigint, present: boolean, dept: string, "
          "job_title: string, city: string>")


def delivery_changes(base: DataFrame, known: DataFrame, edits: DataFrame) -> DataFrame:
    """The net changes of each delivery in ``edits`` to the employees it names.

    ``base`` holds the staff before any edit, ``known`` the latest edit ``e`` of each employee
    so far. Per employee there is one step per delivery, so no window holds more than that. All sides
    of the joins grow with the staff, so they are merged by employee and never broadcast.
    """
    latest = edits.groupBy("employee_id", "delivery_date").agg(F.max("e").alias("e"))
    met = edits.select("employee_id").distinct()
    # Without a date, what was known comes first.
    steps = latest.unionByName(known.join(met.hint("merge"), "employee_id", "left_semi").withColumn("delivery_date", F.lit(None).cast("date")))
    order = Window.partitionBy("employee_id").orderBy(F.asc_nulls_first("delivery_date"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    first = base.select("employee_id", F.struct(*TRACKED).alias("first"))
    steps = (steps.select("employee_id", "delivery_date", F.max("e").over(so_far).alias("e"))
             .withColumn("old", F.lag("e").over(order)).where("delivery_date is not null").join(first.hint("merge"), "employee_id", "left"))
    values = lambda e: F.when(F.col(f"{e}.present"), F.struct(*[F.col(f"{e}.{c}").alias(c) for c in TRACKED]))
    steps = steps.select("delivery_date", "employee_id", values("e").alias("after"),
                         F.when(F.col("old").isNull(), F.col("first")).otherwise(values("old")).alias("before"))
    row = lambda action, side: F.when(F.col(side).isNotNull(), F.struct(F.lit(action).alias("action"), F.col(side).alias("v")))
    changed = steps.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "delivery_date", "employee_id", (F.col("before").isNotNull() & F.col("after").isNotNull()).alias("is_update"),
        F.explode(F.array_compact(F.array(row("DELETE", "before"), row("INSERT", "after")))).alias("c"))
    return changed.select("delivery_date", "employee_id", *[F.col(f"c.v.{c}").alias(c) for c in TRACKED], "c.action", "is_update")


def run_delivery_feed(spark: SparkSession, base: DataFrame, source_dir: str, state_dir: str,
                      compact_every: int = 10) -> DataFrame:
    """Take in the deliveries that arrived in ``source_dir`` and return the whole change log.

    Files hold edits with the ``delivery_date`` that brought them; deliveries arrive in the order
    of their dates, each complete before the job runs. All files found make one batch, whose
    deliveries are worked off in order. The edits that count and the changes are written under
    the batch's number, once: a batch cut off in the middle is taken up again where it stopped,
    and a replayed one adds nothing.
    """
    states, changes = f"{state_dir}/delivered_states", f"{state_dir}/delivered_changes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        present = (F.col("op") != "delete").alias("present")
        edits = batch.select("employee_id", "delivery_date", F.struct("edited_at", "edit_id", present, *TRACKED).alias("e"))
        known = latest_view(spark, states, ["employee_id"], _STATE, before_batch=batch_id)
        write_batch(delivery_changes(base, known, edits), changes, batch_id)
        newest = edits.groupBy("employee_id").agg(F.max("e").alias("e"))
        older = known.select("employee_id", F.col("e").alias("old"))
        write_batch(newest.join(older.hint("merge"), "employee_id", "left")
                    .select("employee_id", F.greatest("e", "old").alias("e")), states, batch_id)
        if batch_id > 0 and batch_id % compact_every == 0:
            compact(spark, states, ["employee_id"], _STATE, batch_id)

    edits = spark.readStream.schema(DELIVERED_EDITS).option("recursiveFileLookup", "true").parquet(source_dir)
    _run(edits.writeStream.foreachBatch(handle), state_dir, "delivered_ckpt")
    return read_batches(spark, changes, CHANGES).drop("batch_id")
