"""The corpus jobs over a data folder: each reads its whole tables and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_dedup,
    nearest,
    pii,
    quality,
    ranked_search,
    substring_dedup,
    token_store,
    toxicity,
    url_filter,
)
from tidewater.session import work_path
from tidewater.sources.tables import read_table


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of sources weighted 3, 1, 2, repeating."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with later occurrences of repeated three-line passages cut out."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), size=2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, with a hash of the items found."""
    marked = decontamination.mark_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    ids = F.array_join(F.sort_array(F.transform("items", lambda x: x.cast("string"))), ",")
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def documents_without_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once all strings of 400 bytes that occur twice are cut."""
    cut = substring_dedup.cut_repeated_substrings(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the good ones among the labelled."""
    scored = quality.classify_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                        read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A severity grade for every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("toxic", "severity")
    return toxicity.grade_toxicity(docs, toxicity.train(docs, labels))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, a digest and all spans."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(text("base"), 256).alias("base_sha256"),
                        text("spans").alias("spans"))


#: Which sites to take pages from.
SITE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by site rules or else by how its URL reads."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are closest to each benchmark item by their words."""
    return ranked_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents and read back where each one lies, with a checksum.

    ``tokenizer`` is the path of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    folder = token_store.write_tokens(read_table(spark, data_dir, "documents"), vocabulary,
                                      work_path(spark, "tokens", fresh=True))
    return token_store.token_digests(spark, folder)
