"""House-price binning by textual range lists."""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.buckets import register_range_bucket
from tidewater.sources.tables import read_table

# The three range lists the price report uses (inclusive whole-number bounds).
PRICE_RANGE_LISTS = (
    "0-1,2-310000,310001-400000,400001-500000",
    "0-210000,210001-350000",
    "0-250000,250001-290001,290002-320000,320001-360000,360001-410000,410001-470001",
)


def home_price_buckets(spark: SparkSession, data_dir: str,
                       lists: tuple[str, str, str] = PRICE_RANGE_LISTS) -> DataFrame:
    """Each sale with one bin number per range list, via the ``range_bucket`` SQL function."""
    name = register_range_bucket(spark)
    sales = read_table(spark, data_dir, "home_sales")
    return sales.select(
        "sale_date", "price",
        *[F.call_function(name, F.col("price").cast("decimal(20,2)"), F.lit(spec)).alias(
            f"bucket_set_{i}") for i, spec in enumerate(lists, start=1)])


def home_price_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and total price per year and bin of the six-range list."""
    b = home_price_buckets(spark, data_dir)
    return (b.groupBy(F.year("sale_date").alias("year"), F.col("bucket_set_3").alias("bin"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("total_price")))


def _whole(text: str) -> int:
    """A bound rounded half up to a whole number, as the SQL function does."""
    return int(decimal.Decimal(text.strip()).quantize(decimal.Decimal(1), decimal.ROUND_HALF_UP))


def _bucket_case(spec: str) -> str:
    parts = [p.split("-") for p in spec.split(",")][:6]
    k = len(parts)
    if k < 6:
        whens = " ".join(f"WHEN price BETWEEN {_whole(lo)} AND {_whole(hi)} THEN {i}"
                         for i, (lo, hi) in enumerate(parts[:-1], start=1))
        return f"CASE {whens} ELSE {k} END" if whens else f"{k}"
    whens = " ".join(f"WHEN price BETWEEN {_whole(lo)} AND {_whole(hi)} THEN {i}"
                     for i, (lo, hi) in enumerate(parts, start=1))
    return f"CASE {whens} WHEN price > {_whole(parts[-1][1])} THEN 6 ELSE 9999 END"


HOME_PRICE_BUCKETS_SQL = (
    "SELECT sale_date, price, "
    + ", ".join(f"CAST({_bucket_case(s)} AS BIGINT) AS bucket_set_{i}"
                for i, s in enumerate(PRICE_RANGE_LISTS, start=1))
    + " FROM home_sales")

HOME_PRICE_BUCKET_COUNTS_SQL = (
    f"SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST({_bucket_case(PRICE_RANGE_LISTS[2])} AS BIGINT) AS bin, "
    "COUNT(*) AS sales, SUM(price) AS total_price FROM home_sales GROUP BY 1, 2")
