"""Results written once: ``<folder>/attempt=<k>``, of which readers take the first complete one.

An attempt is complete once Spark has left its success file there. A job that is run again after
a stop writes a further attempt, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def numbered_folders(spark: SparkSession, folder: str) -> dict[int, str]:
    """The folders ``<name>=<number>`` right below ``folder``, in one listing."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return {}
    found = [st.getPath() for st in fs.listStatus(path) if "=" in st.getPath().getName()]
    return {int(p.getName().split("=", 1)[1]): p.toString() for p in found}


def complete_attempt(spark: SparkSession, folder: str) -> int | None:
    """The first attempt below ``folder`` that was written to its end."""
    fs, _ = _fs(spark, folder)
    return min((a for a, path in numbered_folders(spark, folder).items()
                if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))), default=None)


def write_once(rows: DataFrame, folder: str) -> bool:
    """Write ``rows`` as a new attempt below ``folder`` unless one is complete; tell whether it did."""
    if complete_attempt(rows.sparkSession, folder) is not None:
        return False
    attempt = max(numbered_folders(rows.sparkSession, folder), default=-1) + 1
    rows.write.mode("errorifexists").parquet(f"{folder}/attempt={attempt}")
    return True
