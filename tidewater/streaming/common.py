"""Shared pieces of the streaming jobs: idempotent per-batch output and latest views.

Stateful work (per-key totals, deduplication, latest edits) lives in Spark's state store
(RocksDB by default here, so large state spills to local disk and is checkpointed to the
shared checkpoint location). The update-mode output of every micro-batch is written by
``foreachBatch`` to ``<sink>/batch_id=<n>/attempt=<k>``. A batch replayed after a failure
finds its complete earlier attempt (``_SUCCESS`` present) and writes nothing; an attempt
cut off mid-write is never read, because readers take only the first complete attempt of
each batch. Nothing is deleted or overwritten. The current result is the latest row per
key across batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.attempts import complete_attempt, numbered_folders, write_once

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, ROCKSDB)
        except Exception:
            pass


def write_batch(batch: DataFrame, sink: str, batch_id: int) -> bool:
    """Write one micro-batch's output once; a replay after a completed write is a no-op.

    Tells whether it wrote."""
    return write_once(batch, f"{sink}/batch_id={batch_id}")


def _batches(spark: SparkSession, sink: str, after: int = -1) -> dict[int, int]:
    """The complete attempt of each batch with a number above ``after``; older ones are not looked at."""
    tried = {b: complete_attempt(spark, path) for b, path in numbered_folders(spark, sink).items() if b > after}
    return {b: a for b, a in sorted(tried.items()) if a is not None}


def _read(spark: SparkSession, sink: str, batches: dict[int, int]) -> DataFrame:
    paths = [f"{sink}/batch_id={b}/attempt={a}" for b, a in batches.items()]
    return spark.read.option("basePath", sink).parquet(*paths).drop("attempt")


def read_batch(spark: SparkSession, sink: str, batch_id: int) -> DataFrame:
    """The output of one completed batch."""
    return spark.read.parquet(f"{sink}/batch_id={batch_id}/attempt={complete_attempt(spark, f'{sink}/batch_id={batch_id}')}")


def read_batches(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame:
    """All batch outputs (first complete attempt of each), with a ``batch_id`` column."""
    chosen = _batches(spark, sink)
    if chosen:
        return _read(spark, sink, chosen)
    if schema is None:
        raise FileNotFoundError(f"no completed batch output below {sink}")
    return spark.createDataFrame([], f"{schema}, batch_id int")


def _newest_snapshot(spark: SparkSession, sink: str, below: int | None) -> tuple[int, str | None]:
    """The last batch that a usable snapshot covers, and where it lies (-1 and None without one)."""
    for upto, path in sorted(numbered_folders(spark, f"{sink}_compact").items(), reverse=True):
        if (below is None or upto < below) and (attempt := complete_attempt(spark, path)) is not None:
            return upto, f"{path}/attempt={attempt}"
    return -1, None


def latest_view(spark: SparkSession, sink: str, keys: Sequence[str], schema: str,
                before_batch: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """The newest row per key over all batch outputs (optionally only earlier batches, or
    only the keys in ``only``).

    When a compacted snapshot exists (see ``compact``), it replaces the batches it covers, which
    are not even listed, so the work does not grow with the number of batches.
    """
    upto, snapshot = _newest_snapshot(spark, sink, before_batch)
    newer = {b: a for b, a in _batches(spark, sink, upto).items() if before_batch is None or b < before_batch}
    parts = ([spark.read.parquet(snapshot)] if snapshot else []) + ([_read(spark, sink, newer)] if newer else [])
    if not parts:
        return spark.createDataFrame([], schema)
    log = reduce(DataFrame.unionByName, parts)
    if only is not None:
        log = log.join(only, list(keys), "left_semi")
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("__r"))
    return latest.select(*keys, "__r.*")


def compact(spark: SparkSession, sink: str, keys: Sequence[str], schema: str, upto: int) -> None:
    """Write the newest row per key over batches ``<= upto`` once, as a snapshot."""
    rows = latest_view(spark, sink, keys, schema, before_batch=upto + 1)
    write_once(rows.withColumn("batch_id", F.lit(upto)), f"{sink}_compact/upto={upto}")
