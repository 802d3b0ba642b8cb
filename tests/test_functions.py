import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions.dates import minutes_crossed, parse_text_timestamp, week_start
from tidewater.functions.text import decimal_text, normalize_label
from tidewater.functions.udfs import python_udf
from tidewater.operators.documents import grouped_json_arrays


def test_parse_text_timestamp(spark):
    rows = [("1.2.2024 3:04",), (" 31.12.2023 23:59:59 ",), ("2024-02-30 10:00:00",),
            ("2024-01-05 10:00:00",), ("bad",), (None,), ("13.13.2024 1:00",), ("5.8.2021 0:37",)]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(
        parse_text_timestamp("s").alias("t")).collect()]
    assert got == [dt.datetime(2024, 2, 1, 3, 4), dt.datetime(2023, 12, 31, 23, 59, 59), None,
                   dt.datetime(2024, 1, 5, 10, 0), None, None, None, dt.datetime(2021, 8, 5, 0, 37)]


def test_minutes_cross_midnight_and_ignore_seconds(spark):
    df = spark.createDataFrame([("4.8.2021 23:27:59", "5.8.2021 0:37:00")], "a string, b string")
    r = df.select(minutes_crossed(parse_text_timestamp("a"), parse_text_timestamp("b")).alias("m")).first()
    assert r.m == 70


def test_week_start_and_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 59), " Visa "), (dt.datetime(2024, 1, 1, 0, 0), None)],
                               "t timestamp_ntz, c string")
    got = df.select(week_start("t").alias("w"), normalize_label("c").alias("c")).collect()
    assert [(r.w, r.c) for r in got] == [(dt.date(2024, 1, 1), "visa"), (dt.date(2024, 1, 1), "unknown")]


def test_decimal_text(spark):
    df = spark.createDataFrame([("14.59149621000000",), ("9.31600000",), ("20",), ("0.00000",)], "s string")
    got = [r.t for r in df.select(decimal_text(F.col("s").cast("decimal(30,14)")).alias("t")).collect()]
    assert got == ["14.59149621", "9.316", "20", "0"]


def test_python_udf_triples_and_passes_null(spark):
    python_udf(spark, "triple_it", lambda x: x * 3, "bigint")
    got = [r[0] for r in spark.sql("SELECT triple_it(x) FROM VALUES (1), (NULL), (7) AS t(x)").collect()]
    assert got == [3, None, 21]


def test_grouped_json_arrays_order_across_buckets(spark):
    import json
    rows = [("a", i) for i in (5, 70000, 3, 140001)] + [(None, 2)]
    df = spark.createDataFrame(rows, "g string, id bigint")
    out = {r.g: (r.n, json.loads(r.docs)) for r in grouped_json_arrays(
        df, "g", "id", F.to_json(F.struct("id")), out="docs", count="n").collect()}
    assert out["a"] == (4, [{"id": 3}, {"id": 5}, {"id": 70000}, {"id": 140001}])
    assert out[None] == (1, [{"id": 2}])
