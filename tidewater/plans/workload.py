"""How the warehouse is used: late log rows, busy hours, tables read together, costly queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table


def _seconds(start: str, end: str) -> Column:
    """Exact seconds between two zone-free times, fractions kept."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("decimal(18,6)")


def access_log_late_arrivals(spark: SparkSession, data_dir: str, late_after: int = 3600) -> DataFrame:
    """Per day, how late log rows arrive, to size the late-data window of hourly counts.

    ``window_seconds`` is the smallest delay that covers 99.9% of the day's rows.
    """
    rows = (read_table(spark, data_dir, "access_feed").select("query_id", "query_start_time", "arrived_at").distinct()
            .select(F.to_date("query_start_time").alias("day"),
                    F.ceil(_seconds("query_start_time", "arrived_at")).cast("bigint").alias("delay")))
    # Windows see one row per distinct delay, not one per log row.
    delays = rows.groupBy("day", "delay").agg(F.count("*").alias("n"))
    day = Window.partitionBy("day")
    return (delays.withColumn("upto", F.sum("n").over(day.orderBy("delay"))).withColumn("all", F.sum("n").over(day))
            .groupBy("day").agg(
                F.sum("n").alias("arrivals"),
                F.sum(F.when(F.col("delay") > late_after, F.col("n")).otherwise(0)).alias("late_arrivals"),
                F.min(F.when(F.col("upto") * 1000 >= F.col("all") * 999, F.col("delay"))).alias("window_seconds"),
                F.max("delay").alias("max_delay_seconds")))


ACCESS_LOG_LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT CAST(query_start_time AS DATE) AS day,
         CAST(ceil((epoch_us(arrived_at) - epoch_us(query_start_time)) / 1e6) AS BIGINT) AS delay
  FROM (SELECT DISTINCT * FROM access_feed)),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY delay) AS k, COUNT(*) OVER (PARTITION BY day) AS n FROM d)
SELECT day, COUNT(*) AS arrivals, COUNT(*) FILTER (WHERE delay > 3600) AS late_arrivals,
       MIN(delay) FILTER (WHERE k * 1000 >= n * 999) AS window_seconds, MAX(delay) AS max_delay_seconds
FROM r GROUP BY day
"""


def warehouse_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries per compute warehouse and clock hour, and how many of them ran at the same moment.

    A query runs up to, but not including, its end, and counts in every hour it touches.
    """
    runs = (read_table(spark, data_dir, "query_log").where("end_time > start_time")
            .select("query_id", "warehouse_name", "start_time", "end_time").distinct())
    hour = lambda t: F.date_trunc("hour", t).cast("timestamp_ntz")
    last = F.col("end_time") - F.expr("INTERVAL 0.000001 SECOND")
    touched = runs.select("*", F.explode(F.sequence(hour(F.col("start_time")), hour(last), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    events = touched.select("warehouse_name", "hour", F.explode(F.array(
        F.struct(F.greatest("start_time", "hour").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("step")))).alias("e")).select("warehouse_name", "hour", "e.*")
    key = ["warehouse_name", "hour"]
    steps = (events.where(F.col("at") < F.col("hour") + F.expr("INTERVAL 1 HOUR"))
             .groupBy(*key, F.minute("at").alias("minute"), "at")
             .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("begun")))
    # Running totals within minutes, then over at most 60 minutes: a busy hour is never one task's work.
    within = Window.partitionBy(*key, "minute").orderBy("at")
    minutes = (steps.withColumn("running", F.sum("step").over(within)).groupBy(*key, "minute")
               .agg(F.max("running").alias("peak"), F.sum("step").alias("net"), F.sum("begun").alias("begun")))
    earlier = Window.partitionBy(*key).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    return (minutes.withColumn("peak", F.col("peak") + F.coalesce(F.sum("net").over(earlier), F.lit(0)))
            .groupBy(*key).agg(F.sum("begun").alias("queries"), F.max("peak").alias("peak_queries")))


WAREHOUSE_PEAK_CONCURRENCY_SQL = """
WITH q AS (SELECT DISTINCT * FROM query_log WHERE end_time > start_time),
h AS (SELECT query_id, warehouse_name, start_time, end_time,
             unnest(generate_series(date_trunc('hour', start_time),
                                    date_trunc('hour', end_time - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour
      FROM q),
m AS (SELECT a.warehouse_name, a.hour, a.query_id, COUNT(*) AS running
      FROM h a JOIN h b ON a.warehouse_name = b.warehouse_name AND a.hour = b.hour
       AND b.start_time <= greatest(a.start_time, a.hour) AND b.end_time > greatest(a.start_time, a.hour)
      GROUP BY ALL)
SELECT warehouse_name, hour, COUNT(*) AS queries, MAX(running) AS peak_queries FROM m GROUP BY ALL
"""


def tables_read_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tables that the same queries read, with their lift: above 1 is more than by chance."""
    is_table = lambda o: (o["objectDomain"] == "Table") & o["objectName"].isNotNull()
    tables = F.array_sort(F.array_distinct(F.transform(
        F.filter("base_objects_accessed", is_table), lambda o: o["objectName"])))
    reads = (read_table(spark, data_dir, "access_log").select("query_id", tables.alias("tables"))
             .where(F.size("tables") > 0).dropDuplicates(["query_id"]))
    # A table paired with itself counts its readers, the pair without names counts all queries.
    pairs = F.flatten(F.transform("tables", lambda a, i: F.transform(
        F.slice("tables", i + 1, F.size("tables")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    nameless = F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    counts = (reads.select(F.explode(F.array_append(pairs, nameless)).alias("p"))
              .groupBy("p.a", "p.b").agg(F.count("*").alias("queries")))
    readers = counts.where("a = b")
    return (counts.where("a < b")
            .join(readers.select("a", F.col("queries").cast("double").alias("of_a")), "a")
            .join(readers.select("b", F.col("queries").cast("double").alias("of_b")), "b")
            .select(F.col("a").alias("object_a"), F.col("b").alias("object_b"), "queries",
                    (F.col("queries") * counts.where("a is null").select(F.col("queries").cast("double")).scalar()
                     / (F.col("of_a") * F.col("of_b"))).alias("lift")))


TABLES_READ_TOGETHER_SQL = """
WITH r AS (SELECT DISTINCT a.query_id, o.objectName AS name FROM access_log a, unnest(a.base_objects_accessed) AS u(o)
           WHERE o.objectDomain = 'Table' AND o.objectName IS NOT NULL),
c AS (SELECT name, COUNT(*) AS n FROM r GROUP BY name),
p AS (SELECT x.name AS object_a, y.name AS object_b, COUNT(*) AS queries
      FROM r x JOIN r y ON x.query_id = y.query_id AND x.name < y.name GROUP BY ALL)
SELECT object_a, object_b, queries,
       CAST(queries * (SELECT COUNT(DISTINCT query_id) FROM r) AS DOUBLE) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM p JOIN c a ON a.name = object_a JOIN c b ON b.name = object_b
"""


def query_template(text: str) -> Column:
    """A query's text without comments and values, in small letters and single spaces."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    out = F.regexp_replace(text, r"(?s)/\*.*?\*/", "")
    out = F.regexp_replace(F.regexp_replace(out, "'[^']*'", "?"), "[0-9]+", "?")
    return F.translate(F.trim(F.regexp_replace(out, r"[ \t\r\n]+", " ")), capitals, capitals.lower())


def query_template_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of query (texts that differ in values, case or spacing only) with their total run time."""
    log = read_table(spark, data_dir, "query_log").select(
        "query_id", query_template("query_text").alias("template"), "execution_status",
        _seconds("start_time", "end_time").alias("seconds")).dropDuplicates(["query_id"])
    return log.groupBy("template").agg(
        F.count("*").alias("queries"),
        F.count_if(F.col("execution_status").isin("FAILED_WITH_ERROR", "INCIDENT")).alias("failed"),
        F.sum("seconds").cast("double").alias("total_seconds"))


QUERY_TEMPLATE_COSTS_SQL = r"""
WITH q AS (SELECT DISTINCT * FROM query_log),
t AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        query_text, '/\*.*?\*/', '', 'gs'), '''[^'']*''', '?', 'g'), '[0-9]+', '?', 'g'), '[ \t\r\n]+', ' ', 'g') AS x FROM q)
SELECT lower(trim(x)) AS template, COUNT(*) AS queries,
       COUNT(*) FILTER (WHERE execution_status IN ('FAILED_WITH_ERROR', 'INCIDENT')) AS failed,
       SUM(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS total_seconds
FROM t GROUP BY 1
"""
