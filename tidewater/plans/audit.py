"""Platform audit-log jobs over the access log, the query log and tag references.

The access log holds one row per query with an array of the objects it read. Reads are
flattened with ``posexplode`` (no shuffle). Counts of distinct queries or users per hot
object are computed by Spark's two-phase distinct aggregation, which first shuffles on
(group, distinct value), so one heavily read table does not land in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import broadcast_if_small
from tidewater.session import work_path
from tidewater.sources.tables import read_table

DEFAULT_AS_OF = "2024-06-01 00:00:00"


def object_rows(access: DataFrame) -> DataFrame:
    """One row per element of ``base_objects_accessed`` with its 0-based position."""
    ex = access.select("query_id", "user_name", "query_start_time",
                       F.posexplode("base_objects_accessed").alias("object_index", "o"))
    name = F.col("o.objectName")
    return ex.select(
        "query_id", "user_name", "query_start_time",
        F.col("object_index").cast("bigint").alias("object_index"),
        name.alias("object_name"), F.col("o.objectDomain").alias("object_domain"),
        F.col("o.objectId").alias("object_id"),
        F.split_part(name, F.lit("."), F.lit(1)).alias("database_name"),
        F.split_part(name, F.lit("."), F.lit(2)).alias("schema_name"),
        F.split_part(name, F.lit("."), F.lit(3)).alias("table_name"))


def table_reads(access: DataFrame) -> DataFrame:
    """Flattened reads of objects of domain ``Table`` with a name."""
    return object_rows(access).where((F.col("object_domain") == "Table")
                                     & F.col("object_name").isNotNull())


def access_object_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log flattened to one row per object a query read."""
    return object_rows(read_table(spark, data_dir, "access_log"))


ACCESS_OBJECT_ROWS_SQL = """
SELECT query_id, user_name, query_start_time, CAST(i - 1 AS BIGINT) AS object_index,
       o.objectName AS object_name, o.objectDomain AS object_domain, o.objectId AS object_id,
       split_part(o.objectName, '.', 1) AS database_name, split_part(o.objectName, '.', 2) AS schema_name,
       split_part(o.objectName, '.', 3) AS table_name
FROM (SELECT query_id, user_name, query_start_time, base_objects_accessed[i] AS o, i
      FROM access_log, range(1, CAST(len(base_objects_accessed) AS BIGINT) + 1) AS r(i))
"""


def object_reads_by_role_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct queries and users per day, role and table read."""
    reads = (table_reads(read_table(spark, data_dir, "access_log"))
             .select("query_id", F.to_date("query_start_time").alias("day"), "object_name",
                     "user_name"))
    roles = read_table(spark, data_dir, "query_log").select("query_id", "role_name").distinct()
    j = reads.join(roles, "query_id")
    return (j.groupBy("day", "role_name", "object_name")
            .agg(F.count_distinct("query_id").alias("query_count"),
                 F.count_distinct("user_name").alias("user_count")))


OBJECT_READS_BY_ROLE_DAY_SQL = """
WITH r AS (
  SELECT a.query_id, CAST(a.query_start_time AS DATE) AS day, a.user_name, o.objectName AS object_name
  FROM access_log a, unnest(a.base_objects_accessed) AS u(o)
  WHERE o.objectDomain = 'Table' AND o.objectName IS NOT NULL)
SELECT r.day, q.role_name, r.object_name, COUNT(DISTINCT r.query_id) AS query_count,
       COUNT(DISTINCT r.user_name) AS user_count
FROM r JOIN (SELECT DISTINCT query_id, role_name FROM query_log) q ON r.query_id = q.query_id
GROUP BY 1, 2, 3
"""


def tag_audit(tags: DataFrame, access: DataFrame, queries: DataFrame) -> DataFrame:
    """Per tag value, fully qualified table and role: reads of tagged tables."""
    t = broadcast_if_small(
        tags.where((F.col("tag_name") == "SECURITY_CLASS") & (F.col("domain") == "TABLE"))
        .select("tag_value", F.concat_ws(".", "object_database", "object_schema",
                                         "object_name").alias("object_full_name")).distinct())
    reads = (object_rows(access).where(F.col("object_domain") == "Table")
             .select("query_id", "query_start_time", F.col("object_name").alias("object_full_name")))
    tagged = reads.join(t, "object_full_name")
    q = queries.select("query_id", "role_name").distinct()
    j = tagged.join(q, "query_id")
    return (j.groupBy("tag_value", "object_full_name", "role_name")
            .agg(F.min("query_id").alias("min_query_id"),
                 F.count_distinct("query_id").alias("read_count"),
                 F.min("query_start_time").alias("first_read"),
                 F.max("query_start_time").alias("last_read")))


def tag_audit_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles reading tables tagged with any security class, matched by full name."""
    return tag_audit(read_table(spark, data_dir, "tag_refs"),
                     read_table(spark, data_dir, "access_log"),
                     read_table(spark, data_dir, "query_log"))


TAG_AUDIT_QUALIFIED_SQL = """
WITH t AS (SELECT DISTINCT tag_value, object_database || '.' || object_schema || '.' || object_name AS full_name
           FROM tag_refs WHERE tag_name = 'SECURITY_CLASS' AND domain = 'TABLE'),
r AS (SELECT a.query_id, a.query_start_time, o.objectName AS full_name
      FROM access_log a, unnest(a.base_objects_accessed) AS u(o) WHERE o.objectDomain = 'Table'),
q AS (SELECT DISTINCT query_id, role_name FROM query_log)
SELECT t.tag_value, r.full_name AS object_full_name, q.role_name, MIN(r.query_id) AS min_query_id,
       COUNT(DISTINCT r.query_id) AS read_count, MIN(r.query_start_time) AS first_read,
       MAX(r.query_start_time) AS last_read
FROM r JOIN t ON r.full_name = t.full_name JOIN q ON r.query_id = q.query_id
GROUP BY 1, 2, 3
"""


def recent_tagged_access(tags: DataFrame, access: DataFrame, queries: DataFrame,
                         tag_name: str = "SECURITY_CLASS", tag_value: str = "TOP_SECRET_A",
                         name_pattern: str = "%", as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """Smallest query id per tag, object and role reading tables with one tag value
    since ``as_of`` minus ``days`` (no upper bound). Tables match on the bare table name."""
    since = F.lit(as_of).cast("timestamp_ntz") - F.make_interval(days=F.lit(days))
    t = broadcast_if_small(
        tags.where((F.col("tag_name") == tag_name) & (F.col("tag_value") == tag_value))
        .select("tag_name", "tag_value", F.col("object_name").alias("table_name")).distinct())
    reads = (object_rows(access.where(F.col("query_start_time") >= since))
             .where((F.col("object_domain") == "Table") & F.col("object_name").like(name_pattern))
             .select("query_id", "table_name", F.col("object_name").alias("object_full_name")))
    q = (queries.where(F.col("start_time") >= since).select("query_id", "role_name").distinct())
    j = reads.join(t, "table_name").join(q, "query_id")
    return (j.groupBy("tag_name", "tag_value", "object_full_name", "role_name")
            .agg(F.min("query_id").alias("min_query_id"))
            .select("tag_name", "tag_value", "min_query_id", "object_full_name", "role_name"))


def tagged_table_access_audit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                              tag_value: str = "TOP_SECRET_A", name_pattern: str = "%") -> DataFrame:
    """Which roles read tables tagged ``SECURITY_CLASS = tag_value`` in the last day."""
    return recent_tagged_access(read_table(spark, data_dir, "tag_refs"),
                                read_table(spark, data_dir, "access_log"),
                                read_table(spark, data_dir, "query_log"),
                                tag_value=tag_value, name_pattern=name_pattern, as_of=as_of)


TAGGED_TABLE_ACCESS_AUDIT_SQL = f"""
WITH t AS (SELECT DISTINCT tag_name, tag_value, object_name FROM tag_refs
           WHERE tag_name = 'SECURITY_CLASS' AND tag_value = 'TOP_SECRET_A'),
r AS (SELECT a.query_id, o.objectName AS full_name, split_part(o.objectName, '.', 3) AS table_name
      FROM access_log a, unnest(a.base_objects_accessed) AS u(o)
      WHERE o.objectDomain = 'Table' AND o.objectName LIKE '%'
        AND a.query_start_time >= TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 1 DAY),
q AS (SELECT DISTINCT query_id, role_name FROM query_log
      WHERE start_time >= TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 1 DAY)
SELECT t.tag_name, t.tag_value, MIN(r.query_id) AS min_query_id, r.full_name AS object_full_name, q.role_name
FROM r JOIN t ON r.table_name = t.object_name JOIN q ON r.query_id = q.query_id
GROUP BY t.tag_name, t.tag_value, r.full_name, q.role_name
"""


def top_read_objects(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` tables read by the most distinct queries (ties by name)."""
    counts = (table_reads(read_table(spark, data_dir, "access_log"))
              .groupBy("object_name").agg(F.count_distinct("query_id").alias("query_count")))
    # orderBy + limit plans as a per-partition top-k (TakeOrderedAndProject): no full sort.
    top = counts.orderBy(F.col("query_count").desc(), F.col("object_name").asc()).limit(k)
    w = Window.orderBy(F.col("query_count").desc(), F.col("object_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "object_name",
                      "query_count")


TOP_READ_OBJECTS_SQL = """
WITH c AS (
  SELECT o.objectName AS object_name, COUNT(DISTINCT a.query_id) AS query_count
  FROM access_log a, unnest(a.base_objects_accessed) AS u(o)
  WHERE o.objectDomain = 'Table' AND o.objectName IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY query_count DESC, object_name) AS INTEGER) AS rank,
       object_name, query_count
FROM c ORDER BY query_count DESC, object_name LIMIT 20
"""


def approx_distinct_readers_per_object(spark: SparkSession, data_dir: str,
                                       rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per table (relative std. error ``rsd``).

    At ``rsd=0.02`` Spark uses 4,096 registers (standard error about 1.6%), so an
    estimate strays beyond 5% with probability near 0.2%; sketches merge map-side.
    """
    reads = table_reads(read_table(spark, data_dir, "access_log"))
    return reads.groupBy("object_name").agg(
        F.approx_count_distinct("user_name", rsd).cast("bigint").alias("approx_users"))


def archive_access_log(spark: SparkSession, access: DataFrame, archive: str) -> DataFrame:
    """Write distinct access-log rows below ``archive/day=YYYY-MM-DD``.

    Only the days present in ``access`` are replaced (dynamic partition overwrite), so a
    rerun over the same input leaves the archive as it was. Returns rows and distinct
    queries written per day, read back from the archive.
    """
    with_day = access.withColumn("day", F.to_date("query_start_time"))
    # The distinct aggregates map-side first, so even a huge run of copies of one row is
    # collapsed before the shuffle; its exchange hashes on every column, which spreads a
    # busy day over many writers.
    distinct_rows = with_day.dropDuplicates()
    (distinct_rows.sortWithinPartitions("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(archive))
    days = with_day.select("day").distinct()
    written = spark.read.parquet(archive).join(days, "day", "left_semi")
    return (written.groupBy("day").agg(F.count(F.lit(1)).alias("rows_written"),
                                       F.count_distinct("query_id").alias("queries")))


def access_log_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the access log by day (below the shared work folder) and report per day."""
    return archive_access_log(spark, read_table(spark, data_dir, "access_log"),
                              work_path(spark, "access_log_archive", fresh=True))


ACCESS_LOG_DAILY_ARCHIVE_SQL = """
SELECT CAST(query_start_time AS DATE) AS day, COUNT(*) AS rows_written,
       COUNT(DISTINCT query_id) AS queries
FROM (SELECT DISTINCT * FROM access_log) GROUP BY 1
"""


def audit_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the queries that only one of the two logs knows or that they date differently."""
    reads = read_table(spark, data_dir, "access_log").groupBy("query_id").agg(
        F.min("query_start_time").alias("read_at"))
    runs = read_table(spark, data_dir, "query_log").groupBy("query_id").agg(F.min("start_time").alias("run_at"))
    count = lambda cond: F.count(F.when(cond, 1))
    read, run = F.col("read_at").isNotNull(), F.col("run_at").isNotNull()
    return (reads.join(runs, "query_id", "full")
            .groupBy(F.to_date(F.coalesce("read_at", "run_at")).alias("day"))
            .agg(count(read & run).alias("matched"), count(read & ~run).alias("only_access_log"),
                 count(run & ~read).alias("only_query_log"),
                 count(F.col("read_at") != F.col("run_at")).alias("time_differs")))


AUDIT_LOG_RECONCILIATION_SQL = """
WITH a AS (SELECT query_id, MIN(query_start_time) AS t FROM access_log GROUP BY 1),
q AS (SELECT query_id, MIN(start_time) AS t FROM query_log GROUP BY 1)
SELECT CAST(COALESCE(a.t, q.t) AS DATE) AS day, COUNT(*) FILTER (a.t IS NOT NULL AND q.t IS NOT NULL) AS matched,
       COUNT(*) FILTER (q.t IS NULL) AS only_access_log, COUNT(*) FILTER (a.t IS NULL) AS only_query_log,
       COUNT(*) FILTER (a.t <> q.t) AS time_differs
FROM a FULL JOIN q USING (query_id) GROUP BY 1
"""
