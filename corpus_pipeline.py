"""From raw documents to token shards: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm.decontamination import without_benchmark
from wardflow.llm.jobs import domain_labels, table, tokenizer_path
from wardflow.llm.mixing import drawn, mixing_rates
from wardflow.llm.near_duplicates import without_near_duplicates
from wardflow.llm.quality import accepted
from wardflow.llm.storage import saved
from wardflow.llm.token_shards import read_token_shards, write_token_shards
from wardflow.session import new_output_dir

# Rates stop at one, so no document is repeated; the clean share is set higher than
# can be reached, so clean documents stay and toxic ones give way.
MIX = {"clean": 0.985, "junk": 0.01, "toxic": 0.005}


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return accepted(docs, table(spark, data_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain passages of benchmark items."""
    return without_benchmark(docs, table(spark, data_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents at the rates fitted for ``MIX``."""
    labels = domain_labels(table(spark, data_dir, "labels"))
    return drawn(docs, mixing_rates(docs, labels, MIX, max_rate=1.0))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token shards; returns each document's place in them."""
    path = new_output_dir(spark, "token-shards")
    write_token_shards(docs, path, tokenizer_path())
    return read_token_shards(spark, path)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
