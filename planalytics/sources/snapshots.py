"""Publishing plan tables under dated stamps and reading them back.

Layout: ``{root}/{table}/stamp={stamp}/version={run}/``. A publish writes new
versions under its stamps with the extraction time as a column, then puts all of them
in force by one commit. So a publish that dies midway changes nothing, a rerun with the same
stamp replaces what the stamp shows -- also with an empty result -- and other stamps stay as they were.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import wall_clock
from ..session import new_run_id
from .commits import commit, committed, read_committed
from .store import list_versions, write_version


def stamped(table: str, stamp: str) -> str:
    return f"{table}/stamp={stamp}"


def stamp_folder(root: str, table: str, stamp: str) -> str:
    return f"{root}/{stamped(table, stamp)}"


def prepare_snapshot(tables: dict[str, DataFrame], root: str, stamp: str, extracted_at: _dt.datetime | None = None) -> dict[str, str]:
    """Write each named table under ``stamp``, unseen by readers; returns the versions to commit."""
    run = new_run_id()
    when = extracted_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    for name, df in tables.items():
        times = df.sparkSession.range(1).select(wall_clock(when).alias("extracted_at"))
        write_version(times, f"{stamp_folder(root, name, stamp)}/extracted", run)
        write_version(df.withColumn("extracted_at", wall_clock(when)), stamp_folder(root, name, stamp), run)
    return {stamped(name, stamp): run for name in tables}


def write_snapshot(tables: dict[str, DataFrame], root: str, stamp: str, extracted_at: _dt.datetime | None = None) -> str:
    """Publish the named tables under ``stamp``, all at once; returns the run id."""
    if not tables:
        raise ValueError("no tables to publish")
    versions = prepare_snapshot(tables, root, stamp, extracted_at)
    commit(next(iter(tables.values())).sparkSession, root, versions)
    return next(iter(versions.values()))


def extraction_time(spark: SparkSession, root: str, table: str, stamp: str) -> _dt.datetime:
    """When the rows that a stamp shows were extracted, also if there are none."""
    run = committed(spark, root)[1][stamped(table, stamp)]
    return spark.read.parquet(f"{stamp_folder(root, table, stamp)}/extracted/version={run}").first()["extracted_at"]


def read_snapshot(spark: SparkSession, root: str, table: str, stamp: str) -> DataFrame:
    return read_committed(spark, root, [stamped(table, stamp)])[0]


def snapshot_rows(spark: SparkSession, root: str, published: dict[str, str]) -> DataFrame:
    """``(table_name, snapshot, rows)`` for each table and its stamp, counted from what was written."""
    parts = []
    rows = read_committed(spark, root, [stamped(table, stamp) for table, stamp in published.items()])
    for (table, stamp), df in zip(published.items(), rows):
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), F.lit(stamp).alias("snapshot"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def committed_runs(spark: SparkSession, root: str, table: str, stamp: str) -> list[str]:
    """Runs that wrote the table whole, in order."""
    return list_versions(spark, stamp_folder(root, table, stamp))


def list_published_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files under ``folder`` as ``(path, modified_at, size_bytes)``, paths relative
    to the folder's parent (``Dataout/name.xlsx``). Only file metadata is read."""
    base = folder.rstrip("/")
    parent = base.rsplit("/", 1)[0]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    return files.select(
        F.regexp_replace(F.col("path"), "^(file:)?" + re.escape(parent) + "/", "").alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )
