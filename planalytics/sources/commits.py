"""Commits that put new versions of several tables in force at once.

Tables under a root are written as versions that no reader sees yet. A commit is one small
numbered file, ``{root}/_commits/{number}.json``, that names the version in force of every
table. It appears whole, by a rename that never replaces a file, so readers find either all
tables of a publish or none, and of two writers who prepared the same number only one succeeds. The
file system must offer such a rename, as HDFS does; a local one is safe for a single process.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_id
from .store import file_system, write_version


def committed(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """The latest commit's number and the version of each table; 0 and none before the first."""
    folder, fs = file_system(spark, f"{root}/_commits")
    names = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(x[:-5]) for x in names if x.endswith(".json") and x[:-5].isdigit()]
    if not numbers:
        return 0, {}
    stream = fs.open(file_system(spark, _file(root, max(numbers)))[0])
    try:
        return max(numbers), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _file(root: str, number: int) -> str:
    return f"{root}/_commits/{number:012d}.json"


def _created(spark: SparkSession, path: str, text: str) -> bool:
    """Whether a file with ``text`` was put at ``path``; false if there was one already."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target, fs = file_system(spark, path)
    draft = hadoop.Path(target.getParent(), f".{new_run_id()}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(draft, target, no_options)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    return True


def commit(spark: SparkSession, root: str, versions: Mapping[str, str], based_on: Mapping[str, str | None] | None = None) -> bool:
    """Put ``versions`` (table to version) in force together; other tables stay as they are.

    ``based_on`` names versions that the new ones were computed from. If another is in
    force by now, nothing is committed and the result is false.
    """
    while True:
        number, now = committed(spark, root)
        if any(now.get(table) != version for table, version in (based_on or {}).items()):
            return False
        if _created(spark, _file(root, number + 1), json.dumps(now | dict(versions), sort_keys=True)):
            return True


def read_committed(spark: SparkSession, root: str, tables: list[str]) -> list[DataFrame]:
    """The tables as one commit has them, so they fit together."""
    _, now = committed(spark, root)
    missing = [x for x in tables if x not in now]
    if missing:
        raise FileNotFoundError(f"never published under {root}: {', '.join(missing)}")
    return [spark.read.parquet(f"{root}/{x}/version={now[x]}") for x in tables]


def merge_committed(spark: SparkSession, root: str, table: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Replace ``table`` by ``merge`` of its rows in force (None at first); returns the new ones.

    If another merge commits meanwhile, this one starts again from that result, so neither is lost.
    """
    while True:
        before = committed(spark, root)[1].get(table)
        stored = spark.read.parquet(f"{root}/{table}/version={before}") if before else None
        run = new_run_id()
        path = write_version(merge(stored), f"{root}/{table}", run)
        if commit(spark, root, {table: run}, {table: before}):
            return spark.read.parquet(path)
