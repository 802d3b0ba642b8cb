"""Consecutive surrogate ids in a global order without a single-partition window.

A plain ``row_number()`` over an un-partitioned window moves every row into one task.
Instead we range-partition by the sort key, number rows inside each partition with
``monotonically_increasing_id`` (whose low 33 bits are the row's index in its partition),
count each partition, turn the counts into offsets with a window over the tiny
partition-count table, and broadcast those offsets back. A per-row tie-break is added to
the sort key so runs of equal keys can be split across partitions. The range-partitioned frame is
checkpointed first so the sampled boundaries cannot change between the two uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

_PID = "__tw_pid"
_IDX = "__tw_idx"


def assign_ids(df: DataFrame, order: list[Column], id_col: str = "seq", start: int = 1,
               step: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+step, ... following ``order`` (a total order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A last tie-break unique per row lets the range partitioner split runs of equal sort
    # keys (such as many exact copies of one row), which are interchangeable.
    tied = df.withColumn("__tw_tie", F.monotonically_increasing_id())
    full_order = [*order, F.col("__tw_tie")]
    sorted_parts = tied.repartitionByRange(n, *full_order).sortWithinPartitions(*full_order)
    numbered = (sorted_parts
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_IDX, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
                .checkpoint(eager=True))
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    offsets = (numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__tw_n"))
               .withColumn("__tw_off", F.coalesce(
                   F.sum("__tw_n").over(Window.orderBy(_PID).rowsBetween(
                       Window.unboundedPreceding, -1)), F.lit(0)))
               .select(_PID, "__tw_off"))
    out = numbered.join(F.broadcast(offsets), _PID)
    seq = F.lit(start) + F.lit(step) * (F.col("__tw_off") + F.col(_IDX))
    cols = [c for c in df.columns]
    return out.select(seq.cast("bigint").alias(id_col), *cols)
