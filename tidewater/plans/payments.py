"""Payment reporting jobs for the spend dashboard.

All aggregations here shrink the data to one row per week or day (times card type)
with map-side partial aggregation, so the only shuffle carries partial sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.amounts import exact_sum
from tidewater.functions.dates import week_start
from tidewater.functions.text import normalize_label
from tidewater.operators.ids import assign_ids
from tidewater.sources.tables import read_table


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def weekly_spend(payments: DataFrame, lo: dt.date | str | None = None,
                 hi: dt.date | str | None = None) -> DataFrame:
    """Sum ``amount_spent`` per Monday-started week; keep weeks with start in [lo, hi].

    The range applies to the week start after summing, so a week is wholly in or out.
    Without bounds every week is kept (the defaults are the first and last week).
    """
    weekly = (payments.where(F.col("payment_date").isNotNull())
              .groupBy(week_start("payment_date").alias("week_start"))
              .agg(exact_sum("amount_spent").alias("amount_spent")))
    if lo is not None:
        weekly = weekly.where(F.col("week_start") >= F.lit(lo).cast("date"))
    if hi is not None:
        weekly = weekly.where(F.col("week_start") <= F.lit(hi).cast("date"))
    return weekly.orderBy("week_start")


def default_week_range(payments: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """The first and last week start present: the dashboard's default bounds (one row)."""
    row = payment_bounds(payments).select("min_week_start", "max_week_start").first()
    return (row[0], row[1]) if row else (None, None)


def weekly_card_spend(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    """Weekly spend within an optional [lo, hi] range of week starts."""
    return weekly_spend(_payments(spark, data_dir), lo, hi)


WEEKLY_CARD_SPEND_SQL = """
SELECT CAST(date_trunc('week', payment_date) AS DATE) AS week_start,
       CAST(SUM(CAST(amount_spent AS DECIMAL(38,10))) AS DOUBLE) AS amount_spent
FROM payments WHERE payment_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def weekly_spend_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals and payment counts per normalised card type."""
    p = _payments(spark, data_dir).where(F.col("payment_date").isNotNull())
    return (p.groupBy(week_start("payment_date").alias("week_start"),
                      normalize_label("card_type").alias("card_type"))
            .agg(F.count(F.lit(1)).alias("payments"), exact_sum("amount_spent").alias("amount_spent")))


WEEKLY_SPEND_BY_CARD_SQL = """
SELECT CAST(date_trunc('week', payment_date) AS DATE) AS week_start,
       COALESCE(lower(trim(card_type)), 'unknown') AS card_type,
       COUNT(*) AS payments, CAST(SUM(CAST(amount_spent AS DECIMAL(38,10))) AS DOUBLE) AS amount_spent
FROM payments WHERE payment_date IS NOT NULL
GROUP BY 1, 2
"""


def payments_daily_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts and totals per card type after removing exactly repeated rows."""
    p = _payments(spark, data_dir).where(F.col("payment_date").isNotNull()).dropDuplicates()
    return (p.groupBy(F.to_date("payment_date").alias("day"),
                      normalize_label("card_type").alias("card_type"))
            .agg(F.count(F.lit(1)).alias("payments"), exact_sum("amount_spent").alias("amount_spent")))


PAYMENTS_DAILY_BY_CARD_SQL = """
SELECT CAST(payment_date AS DATE) AS day,
       COALESCE(lower(trim(card_type)), 'unknown') AS card_type,
       COUNT(*) AS payments, CAST(SUM(CAST(amount_spent AS DECIMAL(38,10))) AS DOUBLE) AS amount_spent
FROM (SELECT DISTINCT * FROM payments WHERE payment_date IS NOT NULL)
GROUP BY 1, 2
"""


def payment_bounds(payments: DataFrame) -> DataFrame:
    """Earliest and latest payment time and their week starts (one row)."""
    b = payments.agg(F.min("payment_date").alias("min_payment_date"),
                     F.max("payment_date").alias("max_payment_date"))
    return b.select("min_payment_date", "max_payment_date",
                    week_start("min_payment_date").alias("min_week_start"),
                    week_start("max_payment_date").alias("max_week_start"))


def payment_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default date range of the spend dashboard."""
    return payment_bounds(_payments(spark, data_dir))


PAYMENT_DATE_BOUNDS_SQL = """
SELECT MIN(payment_date) AS min_payment_date, MAX(payment_date) AS max_payment_date,
       CAST(date_trunc('week', MIN(payment_date)) AS DATE) AS min_week_start,
       CAST(date_trunc('week', MAX(payment_date)) AS DATE) AS max_week_start
FROM payments
"""


def ordered_payment_ids(spark: SparkSession, data_dir: str, start: int = 1,
                        step: int = 1) -> DataFrame:
    """Number every payment row consecutively in time order, like an auto-increment insert."""
    p = _payments(spark, data_dir)
    order = [F.col("payment_date").asc_nulls_last(), F.col("id").asc_nulls_last(),
             F.col("card_type").asc_nulls_last(), F.col("amount_spent").asc_nulls_last()]
    return assign_ids(p, order, "seq", start, step)


ORDERED_PAYMENT_IDS_SQL = """
SELECT row_number() OVER (ORDER BY payment_date NULLS LAST, id NULLS LAST,
                          card_type NULLS LAST, amount_spent NULLS LAST) AS seq,
       id, payment_date, card_type, amount_spent
FROM payments
"""


def weekly_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line through weekly totals: x is weeks since the first week."""
    weekly = weekly_spend(_payments(spark, data_dir)).where(F.col("amount_spent").isNotNull())
    # Regress on absolute week numbers; the slope and r^2 do not depend on the origin,
    # and the intercept is moved to the first week afterwards.
    pts = weekly.select(
        (F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7).cast("double").alias("x"),
        F.col("amount_spent").alias("y"))
    fit = pts.agg(F.count(F.lit(1)).alias("weeks"),
                  F.regr_slope("y", "x").alias("slope"),
                  F.regr_intercept("y", "x").alias("intercept0"),
                  F.regr_r2("y", "x").alias("r2"),
                  F.var_pop("y").alias("vy"),
                  F.min("x").alias("x0"))
    ok = F.col("weeks") >= 2
    return fit.select(
        F.col("weeks").cast("bigint").alias("weeks"),
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept0") + F.col("slope") * F.col("x0")).alias("intercept"),
        F.when(ok & (F.col("vy") > 0), F.col("r2")).alias("r_squared"))


WEEKLY_SPEND_TREND_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('week', payment_date) AS DATE) AS week_start, CAST(SUM(CAST(amount_spent AS DECIMAL(38,10))) AS DOUBLE) AS y
  FROM payments WHERE payment_date IS NOT NULL GROUP BY 1),
p AS (SELECT CAST(date_diff('day', (SELECT MIN(week_start) FROM w WHERE y IS NOT NULL), week_start) / 7 AS DOUBLE) AS x, y
      FROM w WHERE y IS NOT NULL)
SELECT COUNT(*) AS weeks,
       CASE WHEN COUNT(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN COUNT(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN COUNT(*) >= 2 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r_squared
FROM p
"""


def approx_weekly_amount_quantiles(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Per week, the median, 90th and 99th percentile of amounts (rank error <= n/accuracy).

    ``percentile_approx`` keeps a bounded-size quantile summary per group and merges the
    partial summaries map-side, so a hot week never collects its rows in one place.
    """
    p = _payments(spark, data_dir).where(
        F.col("amount_spent").isNotNull() & F.col("payment_date").isNotNull())
    q = (p.groupBy(week_start("payment_date").alias("week_start"))
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("amount_spent", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return q.select("week_start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
