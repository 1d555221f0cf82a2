"""One job per operator over the stored tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planalytics.llm import decontaminate, minhash_join, packing, personal_data, radix_dedup, secret_scan, sharding, site_style, token_planes, toxicity, warc_archive
from planalytics.llm.storage import read_table
from planalytics.session import run_folder


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as files of compressed id planes and read them back."""
    docs = read_table(spark, folder, "documents")
    manifest = token_planes.write_token_files(docs, run_folder(spark, "token_files"), vocabulary("word_bpe_49k.json"))
    return token_planes.read_token_files(manifest)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document are passages of the benchmark."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return decontaminate.contamination(docs, benchmark, run_folder(spark, "benchmark_contamination"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share most of their five-word sequences."""
    return minhash_join.near_duplicates(read_table(spark, folder, "documents"), run_folder(spark, "near_duplicates"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and read them back."""
    manifest = warc_archive.write_archives(read_table(spark, folder, "pages"), run_folder(spark, "page_archives"))
    return warc_archive.read_archives(manifest)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text, white space aside, and the one to keep."""
    return radix_dedup.exact_duplicates(read_table(spark, folder, "documents"), run_folder(spark, "exact_duplicates"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return site_style.extract_text(read_table(spark, folder, "pages"), run_folder(spark, "page_text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_documents(docs, read_table(spark, folder, "labels"), run_folder(spark, "toxicity_scores"))
    fold = toxicity.held_out(F.col("doc_id")).alias("held_out")
    return toxicity.score(docs, model).select("doc_id", fold, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes; the shard count is fixed, so grown_shard is null."""
    found = sharding.shard_by_bytes(read_table(spark, folder, "documents"), run_folder(spark, "byte_shards"))
    columns = ["doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")]
    return found.select(*columns)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts and SHA-256 of those that their form settles, and the spans of all."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    settled = F.filter("spans", lambda x: x["kind"] != "literal")
    digest = F.sha2(secret_scan.listed(settled), 256).alias("base_sha256")
    return found.select("doc_id", *map(of_kind, secret_scan.KINDS[:3]), digest, secret_scan.listed(F.col("spans")).alias("spans"))
