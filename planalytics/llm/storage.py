"""Tables and binary files in the shared folder of a run."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that its lineage ends there.

    A lost executor then costs a read, not the work before it, and Spark knows
    the table's size when it chooses how to join it.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_empty(df: DataFrame) -> bool:
    return not df.take(1)


def row_key() -> Column:
    """A number for a document's id and text together, where ids may repeat or be missing."""
    return F.xxhash64("doc_id", "text")


def spread(df: DataFrame, rows: int) -> DataFrame:
    """One task per row for a small table whose rows each stand for much work."""
    return df.repartition(max(1, rows))


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a folder or file named by URI or plain path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, stem: str, suffix: str) -> str:
    """A name no other attempt of the task uses; only files listed in a manifest count."""
    return f"{folder}/{stem}-{uuid.uuid4().hex}{suffix}"


def open_output(uri: str):
    system, path = file_system(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str):
    system, path = file_system(uri)
    return system.open_input_file(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
