"""Gap-free numbering and ranking without moving a whole table into one task.

A window without ``partitionBy`` sends every row to a single partition, and a
window partitioned by a low-cardinality key (a programme, an action) sends a
whole hot group to one task. These helpers instead range-partition the rows on
the full sort key (which splits even a hot group across tasks), number rows
inside each range partition, and add the row counts of the earlier partitions.
The table of per-partition counts has one row per partition, a bound fixed by
the partition count, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(df: DataFrame, order: list[Column], name: str = "n", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order``, which must be a total order.

    The range-partitioned, locally numbered rows are checkpointed once (to
    the session's checkpoint folder), so the per-partition counts and the
    rows they offset come from the same materialised data even if the input
    would not recompute in the same order. The explicit partition count keeps
    adaptive execution from merging the range partitions.
    """
    parts = _partitions(df, partitions)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = counts.select(
        "__pid",
        (F.sum("__cnt").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    return (
        ranged.join(F.broadcast(offsets), "__pid", "left")
        .withColumn(name, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local") + F.lit(1)).cast("bigint"))
        .drop("__pid", "__local", "__off")
    )


def number_rows_by_key(df: DataFrame, key: str, sort_columns: list[str], order: list[Column], name: str = "n", partitions: int | None = None) -> DataFrame:
    """:func:`number_rows` for a table with a unique ``key``: only the key and
    the ``sort_columns`` that ``order`` reads are range-partitioned and
    checkpointed, and the numbers are joined back on the key. Wide rows (long
    texts, many columns) are then neither sorted nor written for numbering;
    a later join on the same key reuses the join's partitioning."""
    cols = [key] + [c for c in sort_columns if c != key]
    numbers = number_rows(df.select(*cols), order, name, partitions).select(key, name)
    return df.join(numbers, key)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on equal keys where null matches null; the right side's key copies are dropped."""
    renamed = right.select(*[F.col(f"`{c}`").alias(f"__r_{c}") if c in keys else F.col(f"`{c}`") for c in right.columns])
    cond = None
    for k in keys:
        part = F.col(f"`{k}`").eqNullSafe(F.col(f"__r_{k}"))
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def number_within(
    df: DataFrame, groups: list[str], order: list[Column], name: str = "n", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1..n inside each group (null is a group) following ``order``.

    Rows are numbered globally in (group, order) order; each group's first
    number, found with a partial aggregation, is then subtracted. Adaptive
    execution splits a hot group on the join back.
    """
    if not groups:
        return number_rows(df, order, name, partitions)
    gcols = [F.col(f"`{g}`").asc_nulls_first() for g in groups]
    numbered = number_rows(df, gcols + order, "__g", partitions)
    starts = numbered.groupBy(*groups).agg(F.min("__g").alias("__start"))
    return (
        null_safe_join(numbered, starts, groups, "left")
        .withColumn(name, (F.col("__g") - F.col("__start") + F.lit(1)).cast("bigint"))
        .drop("__g", "__start")
    )


# Rows per bucket when numbering by a unique integer key.
INDEX_BUCKET = 1 << 20


def number_by_index(
    df: DataFrame, key: str = "_index", groups: list[str] | None = None, name: str = "n", bucket: int = INDEX_BUCKET
) -> DataFrame:
    """Add ``name`` = 1..n inside each group (null is a group), in order of the
    unique integer ``key``.

    Rows are cut into buckets of consecutive key values (``key div bucket``),
    so a bucket never holds more than ``bucket`` rows of a group, however hot
    the group. Rows are numbered inside (group, bucket) with a window, and
    each bucket is offset by the row counts of the group's earlier buckets,
    taken from the small table of bucket counts. Everything derives from the
    values, so recomputing any part gives the same numbers.
    """
    groups = list(groups or [])
    b = F.floor(F.col(key) / F.lit(bucket)).alias("__b")
    with_b = df.withColumn("__b", b)
    w = Window.partitionBy(*groups, "__b").orderBy(F.col(key).asc())
    local = with_b.withColumn("__local", F.row_number().over(w))
    counts = with_b.groupBy(*groups, "__b").agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.partitionBy(*groups).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "__b", F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off"))
    joined = null_safe_join(local, offsets, [*groups, "__b"], "left")
    return joined.withColumn(name, (F.col("__off") + F.col("__local")).cast("bigint")).drop("__b", "__local", "__off")


def number_small(df: DataFrame, order: list[Column], name: str = "n") -> DataFrame:
    """Add ``name`` = 1..N following ``order`` with one window.

    Only for tables bounded by the number of groups of a small dimension
    (summary rows, published files), never for activity-sized tables.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
