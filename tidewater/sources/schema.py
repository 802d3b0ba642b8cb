"""Schema inference from files and creating empty tables from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import work_path
from tidewater.sources.files import csv_fields, numbered_lines
from tidewater.sources.named import NamedTables


def _required_columns(spark: SparkSession, files: list[str]) -> set[str]:
    """Columns that the first Parquet file declares as never NULL (Spark reads all as nullable)."""
    if not files:
        return set()
    hadoop, parquet = spark._jvm.org.apache.hadoop.fs, spark._jvm.org.apache.parquet
    path = hadoop.Path(spark._jvm.java.net.URI(files[0]))
    source = parquet.hadoop.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration())
    reader = parquet.hadoop.ParquetFileReader.open(source)
    try:
        fields = reader.getFooter().getFileMetaData().getSchema().getFields()
        return {f.getName() for f in fields if str(f.getRepetition()) == "REQUIRED"}
    finally:
        reader.close()


def inferred_schema_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """``(column_name, data_type, nullable, ordinal)`` of the files at ``path``.

    For Parquet the schema comes from file footers (merged across files), not from a scan
    of the data; a column is nullable unless the first file requires a value. The result has
    one row per column.
    """
    read = spark.read.format(fmt).option("mergeSchema", "true").load(path)
    schema = read.schema
    required = _required_columns(spark, read.inputFiles()) if fmt == "parquet" else set()
    rows = [(f.name, f.dataType.simpleString(), f.name not in required, i)
            for i, f in enumerate(schema.fields, start=1)]
    return spark.createDataFrame(
        rows, "column_name string, data_type string, nullable boolean, ordinal int")


def create_table_from_schema(spark: SparkSession, source: str, target: str,
                             fmt: str = "parquet") -> str:
    """Create an empty Parquet table at ``target`` with the columns inferred from ``source``."""
    schema = spark.read.format(fmt).option("mergeSchema", "true").load(source).schema
    spark.createDataFrame([], schema).write.mode("error").parquet(target)
    return target


#: What a text must look like to be read as each type, in the order in which types are tried.
_FITS = {
    "bigint": lambda v: v.rlike("^-?[0-9]+$") & v.try_cast("bigint").isNotNull(),
    "double": lambda v: v.rlike("^-?[0-9]+([.][0-9]+)?$"),
    "date": lambda v: v.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & v.try_cast("date").isNotNull(),
    "timestamp": lambda v: v.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & v.try_cast("timestamp_ntz").isNotNull(),
}


def csv_schemas(spark: SparkSession, root: str) -> DataFrame:
    """``(folder, column_name, data_type, nullable, files)``: one schema for each top folder of CSV files.

    The first line with text is a file's header; names count without surrounding spaces and in
    lower case, and only the first of equal ones. A column has the first type of bigint, double,
    date, timestamp and string that all its values in all files fit, and ``files`` have it. It is
    nullable if a file lacks it or a value is empty or missing. Lines are reduced to one row per
    file and position before headers are looked at, so large files spread over all tasks.
    """
    lines = numbered_lines(spark, root, chosen=lambda path: path.endswith(".csv")).select(
        "file_path", "line_number", csv_fields("line").alias("fields"))
    value = F.col("value")
    filled = value.isNotNull() & (value != "")
    values = (lines.where("line_number > 1").select("file_path", F.posexplode("fields").alias("position", "value"))
              .groupBy("file_path", "position").agg(
                  F.count_if(filled).alias("filled"),
                  *[F.count_if(filled & fits(value)).alias(kind) for kind, fits in _FITS.items()]))
    counted = lines.groupBy("file_path").agg((F.count("*") - 1).alias("lines"))
    folder = F.split_part("file_path", F.lit("/"), F.lit(1)).alias("folder")
    headers = (lines.where("line_number = 1").select("file_path", folder, F.posexplode("fields").alias("position", "name"))
               .withColumn("column_name", F.lower(F.trim("name"))).where("column_name != ''")
               .groupBy("folder", "file_path", "column_name").agg(F.min("position").alias("position")))
    columns = (headers.join(counted, "file_path").join(values, ["file_path", "position"], "left")
               .groupBy("folder", "column_name").agg(
                   F.count("*").alias("files"), F.sum("lines").alias("lines"),
                   *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("filled", *_FITS)]))
    in_folder = counted.groupBy(folder).agg(F.count("*").alias("all_files"))
    kind = F.coalesce(*[F.when((F.col("filled") > 0) & (F.col(k) == F.col("filled")), k) for k in _FITS], F.lit("string"))
    return columns.join(in_folder, "folder").select(
        "folder", "column_name", kind.alias("data_type"),
        ((F.col("files") < F.col("all_files")) | (F.col("filled") < F.col("lines"))).alias("nullable"), "files")


def create_csv_tables(tables: NamedTables, root: str, into: str) -> DataFrame:
    """Create an empty table ``<into>.<folder>`` from the schema of each folder, and return the schemas."""
    path = work_path(tables.spark, "csv_schemas", fresh=True)
    csv_schemas(tables.spark, root).write.parquet(path)
    schemas = tables.spark.read.parquet(path)
    columns = F.sort_array(F.collect_list(F.struct("column_name", "data_type")))
    for row in schemas.groupBy("folder").agg(columns.alias("columns")).collect():  # one row per folder
        listed = [f"`{c.column_name.replace('`', '``')}` {c.data_type}" for c in row["columns"]]
        tables.create(f"{into}.{row.folder}", StructType.fromDDL(", ".join(listed)))
    return schemas
