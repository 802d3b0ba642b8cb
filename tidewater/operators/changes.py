"""Applying ordered edit logs, net change capture and validity-interval history.

An edit log row carries the values *after* the edit; ``delete`` removes the key and any
other op makes it present with the edit's values. Edits apply per key in (time, edit id)
order, so the end state of a key is fixed by its last edit alone. That is an aggregate
(``max_by`` on the (time, id) pair), which Spark combines map-side: a key with a huge
number of edits never has its edits gathered in one place. Exact repeats of an edit row
change nothing, because an edit applied twice yields the same state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_edits(edits: DataFrame, key: str, time_col: str, seq_col: str,
               values: Sequence[str], op_col: str = "op", as_of=None) -> DataFrame:
    """One row per key: its last edit before ``as_of`` (exclusive) as ``__present`` + values."""
    e = edits
    if as_of is not None:
        e = e.where(F.col(time_col) < F.lit(as_of).cast("timestamp_ntz"))
    order = F.struct(F.col(time_col), F.col(seq_col))
    payload = F.struct((F.col(op_col) != "delete").alias("__present"),
                       *[F.col(v) for v in values])
    return (e.groupBy(key).agg(F.max_by(payload, order).alias("__last"))
            .select(key, "__last.*"))


def apply_edits(base: DataFrame, edits: DataFrame, key: str, time_col: str, seq_col: str,
                edited: Sequence[str], op_col: str = "op", as_of=None) -> DataFrame:
    """The state of ``base`` after applying the edit log (optionally only edits before ``as_of``).

    Keys without edits keep their row; an edited key takes ``edited`` columns from its last
    edit and every other column from ``base`` (NULL for keys new to ``base``); keys whose
    last edit is a delete are absent.
    """
    last = last_edits(edits, key, time_col, seq_col, edited, op_col, as_of)
    renamed = last.select(key, "__present", *[F.col(c).alias(f"__e_{c}") for c in edited])
    j = base.join(renamed, key, "full_outer")
    keep = F.col("__present").isNull() | F.col("__present")
    out = []
    for c in base.columns:
        if c == key:
            out.append(F.col(key))
        elif c in edited:
            out.append(F.when(F.col("__present").isNull(), F.col(c)).otherwise(
                F.col(f"__e_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return j.where(keep).select(*out)


def column_changes(before: DataFrame, after: DataFrame, key: str,
                   tracked: Sequence[str]) -> DataFrame:
    """Net changes of ``tracked`` columns between two snapshots keyed by a unique ``key``.

    Rows: ``INSERT`` for keys only in ``after``, ``DELETE`` for keys only in ``before``, and a
    ``DELETE`` + ``INSERT`` pair (``is_update`` true) when a tracked value differs
    (NULL equals NULL). Keys whose tracked values end equal give nothing.
    """
    b = before.select(key, *[F.col(c).alias(f"__b_{c}") for c in tracked]).withColumn(
        "__in_b", F.lit(True))
    a = after.select(key, *[F.col(c).alias(f"__a_{c}") for c in tracked]).withColumn(
        "__in_a", F.lit(True))
    j = b.join(a, key, "full_outer")
    in_b = F.coalesce(F.col("__in_b"), F.lit(False))
    in_a = F.coalesce(F.col("__in_a"), F.lit(False))
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"__b_{c}").eqNullSafe(F.col(f"__a_{c}"))
    changed = in_a & in_b & ~same
    old = F.struct(*[F.col(f"__b_{c}").alias(c) for c in tracked], F.lit("DELETE").alias("action"),
                   changed.alias("is_update"))
    new = F.struct(*[F.col(f"__a_{c}").alias(c) for c in tracked], F.lit("INSERT").alias("action"),
                   changed.alias("is_update"))
    rows = F.array_compact(F.array(F.when(in_b & (~in_a | changed), old),
                                   F.when(in_a & (~in_b | changed), new)))
    return j.select(key, F.explode(rows).alias("__c")).select(key, "__c.*")


def version_history(base: DataFrame, edits: DataFrame, key: str, time_col: str, seq_col: str,
                    tracked: Sequence[str], op_col: str = "op") -> DataFrame:
    """Validity intervals of the ``tracked`` values per key.

    The base rows are versions valid from NULL. An edit that changes a tracked value or makes
    an absent key present closes the current version and opens one at its time; a delete
    closes without opening; edits that change nothing open nothing. Zero-length versions
    are dropped.

    The per-key scan runs in two levels so one key with a huge edit log is split: events
    are scanned within (key, hour) chunks, and the state entering each chunk, as well as
    the first change after it, come from a per-chunk summary whose size is bounded by the
    calendar span rather than by the number of edits.
    """
    start = base.select(key, *tracked).select(
        key, F.lit(None).cast("timestamp_ntz").alias("__t"), F.lit(-1).cast("bigint").alias("__s"),
        F.lit(0).alias("__first"), F.lit(True).alias("__present"), *tracked)
    # Exact repeats change nothing; dropping them first (aggregated map-side) keeps a run
    # of copies of one edit from landing in one chunk.
    ev = edits.dropDuplicates().select(key, F.col(time_col).cast("timestamp_ntz").alias("__t"),
                      F.col(seq_col).cast("bigint").alias("__s"), F.lit(1).alias("__first"),
                      (F.col(op_col) != "delete").alias("__present"), *tracked)
    ev = ev.select(key, "__t", "__s", "__first", "__present",
                   *[F.when(F.col("__present"), F.col(c)).alias(c) for c in tracked])
    allev = start.unionByName(ev).withColumn(
        "__c", F.when(F.col("__first") == 0, F.lit(-1)).otherwise(
            F.datediff(F.to_date("__t"), F.lit("1970-01-01").cast("date")).cast("bigint") * 24
            + F.hour("__t")).cast("bigint"))
    chunk = [key, "__c"]
    order = ["__first", "__t", "__s"]
    state = F.struct(F.col("__present").alias("p"), *[F.col(c) for c in tracked])

    # Level 1 summary: each chunk's final state; the state entering a chunk is the final
    # state of the chunk before it.
    summary = (allev.groupBy(*chunk)
               .agg(F.max_by(state, F.struct(*order)).alias("__last")))
    wk = Window.partitionBy(key).orderBy("__c")
    summary = summary.withColumn("__in", F.lag("__last").over(wk))

    w = Window.partitionBy(*chunk).orderBy(*order)
    x = (allev.join(summary.select(*chunk, "__in"), chunk)
         .withColumn("__pos", F.row_number().over(w))
         .withColumn("__prev", F.when(F.col("__pos") == 1, F.col("__in")).otherwise(
             F.lag(state).over(w))))
    prev_present = F.coalesce(F.col("__prev.p"), F.lit(False))
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"__prev.{c}"))
    change = (F.col("__present") != prev_present) | (F.col("__present") & ~same)
    marked = x.where(change).select(key, "__c", "__t", "__s", "__first", "__present", *tracked)

    # Level 2: a version ends at the next change event, in its own chunk or, for the last
    # change of a chunk, at the first change of the nearest later chunk that has one.
    firsts = (marked.groupBy(*chunk)
              .agg(F.min_by(F.col("__t"), F.struct(*order)).alias("__first_change")))
    nxt = Window.partitionBy(key).orderBy("__c").rowsBetween(1, Window.unboundedFollowing)
    firsts = firsts.withColumn("__next_chunk_change",
                               F.first("__first_change", ignorenulls=True).over(nxt))
    wc = Window.partitionBy(*chunk).orderBy(*order)
    versions = (marked.join(firsts.select(*chunk, "__next_chunk_change"), chunk)
                .withColumn("__pos", F.row_number().over(wc))
                .withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*chunk)))
                .withColumn("valid_to", F.when(F.col("__pos") == F.col("__n"),
                                               F.col("__next_chunk_change"))
                            .otherwise(F.lead("__t").over(wc)))
                .where("__present"))
    return (versions.where(F.col("valid_to").isNull() | F.col("__t").isNull()
                           | (F.col("__t") != F.col("valid_to")))
            .select(key, *tracked, F.col("__t").alias("valid_from"), "valid_to"))
