"""Versioned table folders: write-once versions, read the latest.

A table lives at ``{root}/{name}/version={v}/``. Each write goes to a new
version folder and never touches an earlier one; readers take the greatest
committed version (one holding Spark's ``_SUCCESS`` marker). Rewriting a
table therefore replaces it as a whole, also with an empty result, and a
write that dies midway leaves the previous version in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_versions(spark: SparkSession, folder: str, prefix: str = "version=") -> list[str]:
    """Committed version names under ``folder``, in increasing order."""
    p, fs = file_system(spark, folder)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name[len(prefix):])
    return sorted(names)


def write_version(df: DataFrame, folder: str, version: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version under ``folder``; fails if that version exists."""
    path = f"{folder}/version={version}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def read_latest(spark: SparkSession, folder: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """The greatest committed version under ``folder``; an empty frame of ``schema`` if none."""
    versions = list_versions(spark, folder)
    if not versions:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {folder}")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{folder}/version={versions[-1]}")
