"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept: toxic ones go, then copies,
then near-copies, then those with benchmark passages; the rest is packed. ``run`` writes
every stage's result as Parquet in the session's shared folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planalytics.llm import decontaminate, jobs, minhash_join, packing, radix_dedup, toxicity
from planalytics.llm.storage import read_table, saved
from planalytics.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    folder = run_folder(spark, "drop_toxic")
    model = toxicity.fit_documents(docs, read_table(spark, sf_dir, "labels"), folder)
    return toxicity.without_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text, white space aside."""
    return radix_dedup.without_duplicates(docs, run_folder(spark, "drop_copies")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return minhash_join.one_of_each(docs, run_folder(spark, "drop_near_copies")).select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages don't contaminate."""
    return decontaminate.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"), run_folder(spark, "drop_benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences for training."""
    return packing.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
