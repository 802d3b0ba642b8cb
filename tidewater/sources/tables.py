"""Reading the warehouse's Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def align_to_schema(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, ignoring case, cast to their types;
    columns missing from ``df`` come as NULL and extra columns are dropped."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(by_lower[f.name.lower()]) if f.name.lower() in by_lower else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in schema.fields])


def append_by_name(spark: SparkSession, df: DataFrame, table_path: str) -> None:
    """Append ``df`` to the Parquet table at ``table_path``, matching columns by name."""
    schema = spark.read.parquet(table_path).schema
    align_to_schema(df, schema).write.mode("append").parquet(table_path)
