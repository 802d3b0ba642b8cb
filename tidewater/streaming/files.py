"""File-arrival loads: each landed file is loaded exactly once across runs and restarts.

The streaming file source records every file it has taken in its checkpoint, so a rerun
over the same folder skips files already loaded. Files are taken in modification-time
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.landing import CONTACT_SCHEMA, KEYWORD_FILE, TXN_SCHEMA, UNQUOTED_EMPTY
from tidewater.sources.files import relative_to, root_path
from tidewater.streaming.common import read_batch, read_batches, write_batch


def _csv_stream(spark: SparkSession, folder: str, schema: str, max_files: int, **options):
    opts = {"header": "true", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "recursiveFileLookup": "true",
            "maxFilesPerTrigger": str(max_files), "nullValue": UNQUOTED_EMPTY}
    opts.update(options)
    return spark.readStream.options(**opts).schema(schema).csv(folder)


def run_txn_file_load(spark: SparkSession, root: str, table: str, checkpoint: str,
                      prefix: str = "txn/", max_files: int = 100) -> DataFrame:
    """Append every transaction file below ``prefix`` to ``table`` (Parquet file sink,
    exactly once) and return the table."""
    base = root_path(spark, root)
    s = _csv_stream(spark, f"{base}/{prefix}", TXN_SCHEMA, max_files, mode="FAILFAST")
    rows = s.select(relative_to(F.col("_metadata.file_path"), base, encoded=True).alias("filename"),
                    "date_time", "trans_amount")
    q = (rows.writeStream.format("parquet").option("path", table)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(table)


CONTACT_COLUMNS = f"filename string, {CONTACT_SCHEMA}"


def contacts_table(spark: SparkSession, table: str) -> DataFrame:
    """The contacts table loaded by ``run_contacts_copy``."""
    return read_batches(spark, table, CONTACT_COLUMNS).drop("batch_id")


def run_contacts_copy(spark: SparkSession, root: str, table: str, checkpoint: str,
                      prefix: str = "contacts/", max_files: int = 100) -> int:
    """Load new contacts data files into ``table``; return the rows loaded by this run.

    Keyword files are skipped. A value that cannot be cast fails the run and none of its
    batch's rows are written; the batch is retried on the next run.
    """
    base = root_path(spark, root)
    schema = f"{CONTACT_SCHEMA}, _corrupt_record string"
    s = _csv_stream(spark, f"{base}/{prefix}", schema, max_files, mode="PERMISSIVE",
                    columnNameOfCorruptRecord="_corrupt_record")
    rows = s.select(relative_to(F.col("_metadata.file_path"), base, encoded=True).alias("filename"),
                    "id", "first_name", "last_name", "catch_phrase", "timestamp", "_corrupt_record")
    loaded: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        data = batch.where(F.element_at(F.split("filename", "/"), -1) != KEYWORD_FILE)
        bad = data.where(F.col("_corrupt_record").isNotNull()).select("filename").limit(1).collect()
        if bad:
            raise ValueError(f"value that cannot be cast in {bad[0]['filename']}")
        out = data.drop("_corrupt_record")
        if write_batch(out, table, batch_id):
            loaded.append(read_batch(spark, table, batch_id).count())

    q = (rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return sum(loaded)
