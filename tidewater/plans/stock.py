"""Stock-check series: forward fills, previous values, as-of joins and daily gap filling.

Series are keyed by product and ordered by check date (NULLs last) then id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.fills import carry_forward, latest_flagged_date
from tidewater.sources.tables import read_table


def _stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_checks").select(
        "id", "product", "date_of_check", "stock_amount")


def stock_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each missing amount takes the product's latest earlier counted amount."""
    s = _stock(spark, data_dir)
    return carry_forward(s, "product", "date_of_check", "id", "stock_amount",
                         "filled_stock_amount", include_current=True)


STOCK_FORWARD_FILL_SQL = """
SELECT id, product, date_of_check, stock_amount,
       last_value(stock_amount IGNORE NULLS) OVER (
         PARTITION BY product ORDER BY date_of_check NULLS LAST, id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_stock_amount
FROM stock_checks
"""


def previous_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product's previous counted amount strictly before each check."""
    s = _stock(spark, data_dir)
    return carry_forward(s, "product", "date_of_check", "id", "stock_amount",
                         "previous_amount", include_current=False)


PREVIOUS_STOCK_VALUE_SQL = """
SELECT id, product, date_of_check, stock_amount,
       last_value(stock_amount IGNORE NULLS) OVER (
         PARTITION BY product ORDER BY date_of_check NULLS LAST, id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_amount
FROM stock_checks
"""


def latest_prior_check_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest date at or before each check on which its product was counted."""
    s = _stock(spark, data_dir)
    return latest_flagged_date(s, "product", "date_of_check", F.col("stock_amount").isNotNull(),
                               "last_counted_date")


LATEST_PRIOR_CHECK_DATE_SQL = """
SELECT r.id, r.product, r.date_of_check, r.stock_amount,
       (SELECT MAX(v.date_of_check) FROM stock_checks v
        WHERE v.product = r.product AND v.stock_amount IS NOT NULL
          AND v.date_of_check <= r.date_of_check) AS last_counted_date
FROM stock_checks r
"""


def stock_asof_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each check to the product's counted checks on the latest counted date at or
    before it; a check with several counted rows on that date appears once per row."""
    s = _stock(spark, data_dir)
    keyed = latest_flagged_date(s, "product", "date_of_check", F.col("stock_amount").isNotNull(),
                                "__d").where(F.col("__d").isNotNull())
    counted = (s.where(F.col("stock_amount").isNotNull() & F.col("product").isNotNull()
                       & F.col("date_of_check").isNotNull())
               .select(F.col("product").alias("__p"), F.col("date_of_check").alias("__vd"),
                       F.col("stock_amount").alias("__v")))
    j = keyed.join(counted, (keyed["product"] == counted["__p"]) & (keyed["__d"] == counted["__vd"]))
    return j.select("id", "product", "date_of_check", "stock_amount",
                    F.coalesce("stock_amount", "__v").alias("filled_stock_amount"))


STOCK_ASOF_FILL_SQL = """
WITH d AS (
  SELECT r.*, (SELECT MAX(v.date_of_check) FROM stock_checks v
               WHERE v.product = r.product AND v.stock_amount IS NOT NULL
                 AND v.date_of_check <= r.date_of_check) AS d
  FROM stock_checks r WHERE r.product IS NOT NULL AND r.date_of_check IS NOT NULL)
SELECT d.id, d.product, d.date_of_check, d.stock_amount,
       COALESCE(d.stock_amount, v.stock_amount) AS filled_stock_amount
FROM d JOIN stock_checks v
  ON v.product = d.product AND v.date_of_check = d.d AND v.stock_amount IS NOT NULL
"""


def stock_daily_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product and calendar day between its first and last check, carrying
    the last counted amount over days without a count."""
    s = _stock(spark, data_dir).where(F.col("product").isNotNull()
                                      & F.col("date_of_check").isNotNull())
    per_day = (s.groupBy("product", F.col("date_of_check").alias("day"))
               .agg(F.max_by(F.when(F.col("stock_amount").isNotNull(), F.col("stock_amount")),
                             F.when(F.col("stock_amount").isNotNull(), F.col("id"))).alias("amt"),
                    (F.count("stock_amount") > 0).alias("observed")))
    spans = s.groupBy("product").agg(F.min("date_of_check").alias("lo"),
                                     F.max("date_of_check").alias("hi"))
    days = spans.select("product", F.explode(F.sequence("lo", "hi")).alias("day"))
    w = Window.partitionBy("product").orderBy("day").rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    full = days.join(per_day, ["product", "day"], "left")
    return full.select("product", "day", F.coalesce("observed", F.lit(False)).alias("observed"),
                       F.last("amt", ignorenulls=True).over(w).alias("stock_amount"))


STOCK_DAILY_GAP_FILL_SQL = """
WITH s AS (SELECT * FROM stock_checks WHERE product IS NOT NULL AND date_of_check IS NOT NULL),
per_day AS (
  SELECT product, date_of_check AS day, arg_max(stock_amount, id) FILTER (WHERE stock_amount IS NOT NULL) AS amt,
         COUNT(stock_amount) > 0 AS observed
  FROM s GROUP BY 1, 2),
spans AS (SELECT product, MIN(date_of_check) lo, MAX(date_of_check) hi FROM s GROUP BY 1),
days AS (SELECT product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT days.product, days.day, COALESCE(per_day.observed, false) AS observed,
       last_value(per_day.amt IGNORE NULLS) OVER (PARTITION BY days.product ORDER BY days.day
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stock_amount
FROM days LEFT JOIN per_day ON days.product = per_day.product AND days.day = per_day.day
"""


def stock_matched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each check, how many amounts were counted on the latest counted date and their range."""
    s = _stock(spark, data_dir)
    counted = s.where("stock_amount is not null").groupBy(
        F.col("product").alias("_p"), F.col("date_of_check").alias("_d")).agg(
        F.count("*").alias("counts"), F.min("stock_amount").alias("min_amount"), F.max("stock_amount").alias("max_amount"))
    dated = latest_flagged_date(s, "product", "date_of_check", F.col("stock_amount").isNotNull(), "matched_date")
    return (dated.join(counted, (F.col("product") == F.col("_p")) & (F.col("matched_date") == F.col("_d")), "left")
            .select("id", "product", "date_of_check", "stock_amount", "matched_date",
                    F.coalesce("counts", F.lit(0)).cast("bigint").alias("counts"), "min_amount", "max_amount"))


STOCK_MATCHED_COUNTS_SQL = """
WITH d AS (
  SELECT r.id, r.product, r.date_of_check, r.stock_amount,
         (SELECT MAX(v.date_of_check) FROM stock_checks v WHERE v.product = r.product
            AND v.stock_amount IS NOT NULL AND v.date_of_check <= r.date_of_check) AS matched_date
  FROM stock_checks r)
SELECT d.*, (SELECT COUNT(*) FROM stock_checks v WHERE v.product = d.product AND v.date_of_check = d.matched_date
               AND v.stock_amount IS NOT NULL) AS counts,
       (SELECT MIN(stock_amount) FROM stock_checks v WHERE v.product = d.product AND v.date_of_check = d.matched_date) AS min_amount,
       (SELECT MAX(stock_amount) FROM stock_checks v WHERE v.product = d.product AND v.date_of_check = d.matched_date) AS max_amount
FROM d
"""


def stock_product_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's share of all checks, to watch the products that the fills must split."""
    checks = read_table(spark, data_dir, "stock_checks").groupBy("product").agg(F.count("*").alias("checks"))
    total = checks.agg(F.sum("checks").alias("_total"))
    return checks.join(F.broadcast(total)).select("product", "checks", (F.col("checks") / F.col("_total")).alias("share"))


STOCK_PRODUCT_SKEW_SQL = """
SELECT product, COUNT(*) AS checks, COUNT(*) / (SELECT COUNT(*) FROM stock_checks) AS share
FROM stock_checks GROUP BY product
"""
