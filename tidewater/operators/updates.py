"""Pure, audited update steps over a table snapshot.

Parquet tables cannot be updated in place, so an update step is a projection: every
assignment becomes ``when(condition, new).otherwise(old)`` evaluated against the *old*
row in one ``select`` (the condition and every right-hand side see the row as it was),
and the caller writes the result as a new snapshot.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.attempts import complete_attempt, write_once


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Overwrite ``assignments`` on rows where ``condition`` is true; keep column order."""
    hit = F.coalesce(condition, F.lit(False))
    return df.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in df.columns])


def stamp_text(step: str, at) -> str:
    """The audit stamp ``<step> at <time>`` written into updated rows."""
    return f"{step} at {at.isoformat(sep=' ', timespec='milliseconds')}"


def apply_update_steps(spark, table: DataFrame, steps, target_dir: str, clock,
                       stamp_col: str = "task_used") -> DataFrame:
    """Run dependent update steps in order, each written as its own snapshot.

    ``steps`` is a sequence of ``(name, build)`` where ``build(df, stamp)`` returns the
    updated frame. Step *k* reads the snapshot written by step *k-1*, so it only runs once
    that step has succeeded; every step stamps its rows with one ``<name> at <time>``
    taken from ``clock()``, and the times strictly increase from step to step.

    The snapshots in ``target_dir`` are the record of finished steps: run again after a failure,
    the job keeps them with their stamps and goes on at the first step that has none.
    """
    current = table
    last = None
    for i, (name, build) in enumerate(steps, start=1):
        folder = f"{target_dir}/step{i}"
        if complete_attempt(spark, folder) is None:
            at = clock()
            while last is not None and at <= last:
                time.sleep(0.001)
                at = clock()
            last = at
            write_once(build(current, stamp_text(name, at)), folder)
        current = spark.read.parquet(f"{folder}/attempt={complete_attempt(spark, folder)}")
    return current
