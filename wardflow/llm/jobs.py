"""Runnable corpus jobs: each takes ``(spark, data_dir)`` and returns its result.

``data_dir`` holds ``documents``, ``pages``, ``benchmark``, ``labels`` and
``embeddings`` as Parquet tables.  Written files go to the shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.decontamination import benchmark_passages
from wardflow.llm.line_runs import delete_repeated_runs
from wardflow.llm.main_text import extract_main_text
from wardflow.llm.mixing import mixing_rates
from wardflow.llm.near_duplicates import near_duplicates
from wardflow.llm.pair_encoding import decode_ids, encode_texts
from wardflow.llm.quality import score_quality
from wardflow.llm.token_alignment import align_tokens, group_checksums, pair_counts, score_links
from wardflow.llm.token_shards import read_token_shards, write_token_shards
from wardflow.llm.url_rules import UrlRule, judge_urls, url_path
from wardflow.llm.vector_duplicates import vector_duplicates
from wardflow.llm.warc import capture_history, read_runs, write_archives
from wardflow.session import new_output_dir

URL_RULES = [UrlRule("allow", "org/"), UrlRule("block", "example.org/es/"), UrlRule("block", "example.org/en/1"),
             UrlRule("allow", "com/fr/"), UrlRule("block", "com/de/")]
# Shares of the corpus' words that documents of each kind should have.
DOMAIN_WEIGHTS = {"clean": 0.9, "junk": 0.08, "toxic": 0.02}
TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def domain_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain``: toxic documents, clean ones, and junk."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
              .when(F.col("quality") == 0, "junk"))
    return labels.select("doc_id", domain.alias("domain"))


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every page address.

    Rules are mined from addresses of labelled documents: the last number in a
    path is the id of the document that the page shows.
    """
    pages = table(spark, data_dir, "pages")
    verdict = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), "block").otherwise("allow")
    shown = F.regexp_extract(url_path("url"), r"/(\d{1,18})[^/\d]*/?$", 1)
    labelled = (pages.select("url", F.when(shown != "", shown).cast("bigint").alias("doc_id")).where("doc_id is not null")
                .join(table(spark, data_dir, "labels"), "doc_id").select("url", verdict.alias("verdict")))
    return judge_urls(pages, URL_RULES, labelled)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by four-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), words=4)


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    return benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and return the merged capture history read back from them."""
    path = new_output_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    return capture_history(read_runs(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and return each one's place and checksum read back from them."""
    path = new_output_dir(spark, "token-shards")
    write_token_shards(table(spark, data_dir, "documents"), path, tokenizer_path())
    return read_token_shards(spark, path)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def group_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings."""
    return vector_duplicates(table(spark, data_dir, "embeddings"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def delete_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs."""
    return delete_repeated_runs(table(spark, data_dir, "documents"))


def fit_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate of every document for the target shares of clean, junk and toxic words."""
    return mixing_rates(table(spark, data_dir, "documents"), domain_labels(table(spark, data_dir, "labels")),
                        DOMAIN_WEIGHTS)


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's byte-pair ids, and the checksum of the text decoded from them."""
    path = tokenizer_path(WORD_TOKENIZER_FILE)
    decoded = decode_ids(encode_texts(table(spark, data_dir, "documents"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and links between the tokens of two tokenizers for every document, scored by corpus-wide counts."""
    aligned = align_tokens(table(spark, data_dir, "documents"), tokenizer_path(), tokenizer_path(PIECE_TOKENIZER_FILE))
    scores = score_links(aligned, pair_counts(aligned))
    totals = [F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("n_best", "count_sum")]
    return (aligned.drop("a", "b").join(group_checksums(aligned), "row").join(scores, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", *totals, "groups_sha256"))
