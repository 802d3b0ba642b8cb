"""Gap filling over ordered series, safe for skewed series keys.

A window partitioned only by the series key sends a whole series to one task; one hot
product can hold a large share of all rows. These operators run a two-level scan
instead: rows are first grouped into order-consistent *chunks* (series key, date, id
bucket), scanned inside each chunk, and each chunk then receives the value carried in
from earlier chunks, computed over a per-chunk summary that is orders of magnitude
smaller than the data. NULL series keys and NULL dates are handled through explicit
null flags, so every join is a plain equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKET = 1 << 20  # ids per chunk inside one series and date


def _chunk_columns(df: DataFrame, key: str, date: str, tiebreak: str) -> DataFrame:
    return (df.withColumn("__k_null", F.col(key).isNull())
            .withColumn("__k", F.coalesce(F.col(key).cast("string"), F.lit("")))
            .withColumn("__d_null", F.col(date).isNull())
            .withColumn("__d", F.coalesce(F.col(date), F.lit("1970-01-01").cast("date")))
            .withColumn("__b", F.coalesce(F.floor(F.col(tiebreak) / ID_BUCKET), F.lit(1 << 62))))


_SERIES = ["__k_null", "__k"]
_CHUNK = ["__k_null", "__k", "__d_null", "__d", "__b"]


def _order_in_chunk(tiebreak: str) -> list[Column]:
    return [F.col(tiebreak).asc_nulls_last()]


def carry_forward(df: DataFrame, key: str, date: str, tiebreak: str, value: str,
                  out: str, include_current: bool = True) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` in (date NULLS LAST, tiebreak) order per ``key``.

    With ``include_current`` the row's own value counts (a forward fill); without it only
    strictly earlier rows do (the previous counted value).
    """
    c = _chunk_columns(df, key, date, tiebreak)
    w = Window.partitionBy(*_CHUNK).orderBy(*_order_in_chunk(tiebreak))
    frame = (w.rowsBetween(Window.unboundedPreceding, Window.currentRow) if include_current
             else w.rowsBetween(Window.unboundedPreceding, -1))
    c = c.withColumn("__local", F.last(F.col(value), ignorenulls=True).over(frame))
    summary = (c.where(F.col(value).isNotNull())
               .groupBy(*_CHUNK)
               .agg(F.max_by(F.col(value), F.col(tiebreak)).alias("__chunk_last")))
    all_chunks = c.select(*_CHUNK).distinct()
    ws = (Window.partitionBy(*_SERIES)
          .orderBy("__d_null", "__d", "__b")
          .rowsBetween(Window.unboundedPreceding, -1))
    carried = (all_chunks.join(summary, _CHUNK, "left")
               .withColumn("__carry", F.last("__chunk_last", ignorenulls=True).over(ws))
               .select(*_CHUNK, "__carry"))
    joined = c.join(carried, _CHUNK, "left")
    return joined.withColumn(out, F.coalesce(F.col("__local"), F.col("__carry"))).select(
        *df.columns, out)


def latest_flagged_date(df: DataFrame, key: str, date: str, flag: Column, out: str) -> DataFrame:
    """Add ``out``: per ``key``, the greatest ``date`` at or before the row's date whose
    day holds a row with ``flag`` true; NULL when key or date is NULL or none exists.

    Works on a per (key, date) summary, so the window runs over days, not rows.
    """
    days = (df.where(F.col(key).isNotNull() & F.col(date).isNotNull())
            .groupBy(key, date).agg(F.max(flag.cast("int")).alias("__flag")))
    w = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow)
    days = days.withColumn(out, F.max(F.when(F.col("__flag") == 1, F.col(date))).over(w)).drop(
        "__flag")
    return df.join(days, [key, date], "left").select(*df.columns, out)
