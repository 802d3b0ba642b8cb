"""Turn raw documents into a training mix: five stages, each written out before the next.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/out/mix")

Every stage takes the documents that the one before kept and returns documents with the same
columns; the last adds how many words the mix takes from each. Ids must be unique. NULL texts,
empty texts and empty tables pass through all stages without error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import mark_contamination
from tidewater.llm.line_dedup import drop_repeated_lines
from tidewater.llm.mixing import mix_sources
from tidewater.llm.near_dedup import near_duplicates
from tidewater.llm.quality import classify_documents
from tidewater.session import work_path
from tidewater.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = classify_documents(docs, read_table(spark, sf_dir, "labels"))
    return scored.where("predicted = 1").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three or more lines that an earlier document has too."""
    cut = drop_repeated_lines(docs)
    return cut.select(*[F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col(c)).cast(docs.schema[c].dataType)
                        .alias(c) if c == "n_chars" else c for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return mark_contamination(docs, read_table(spark, sf_dir, "benchmark")).where(~F.col("contaminated")).select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix takes words from; ``taken`` counts them, repeats included."""
    taken = mix_sources(docs).where("taken > 0").select("doc_id", "size", "target", "taken")
    return docs.select([c for c in docs.columns if c not in ("size", "target", "taken")]).join(taken, "doc_id")


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; results lie in the shared work folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_path(spark, "corpus", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
