"""Implementation intervals: validity, day expansion, merging, overlaps, clipping.

An interval is a ``datas_impl`` row with a start and an end date. It is
valid when both are present and the start is not after the end.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .numbering import null_safe_join

START = "subactividade_data_inicio"
END = "subactividade_data_fim"

# Width in days of the buckets that turn the overlap test into an equi-join.
OVERLAP_BUCKET_DAYS = 32


def is_valid(start: str = START, end: str = END):
    return F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))


def valid_intervals(datas: DataFrame, start: str = START, end: str = END) -> DataFrame:
    return datas.where(is_valid(start, end))


def expand_days(datas: DataFrame, start: str = START, end: str = END, lo=None, hi=None) -> DataFrame:
    """One row per day of each valid interval (``day``), optionally clipped to [lo, hi].

    Invalid intervals give no days. Expansion is a per-row generator: no shuffle.
    """
    s, e = F.col(start), F.col(end)
    if lo is not None:
        s = F.greatest(s, F.lit(lo).cast("date"))
    if hi is not None:
        e = F.least(e, F.lit(hi).cast("date"))
    rows = valid_intervals(datas, start, end).where(s <= e)
    return rows.withColumn("day", F.explode(F.sequence(s, e)))


def merge_intervals(
    datas: DataFrame, key: str = "_parent_index", start: str = START, end: str = END, partitions: int | None = None
) -> DataFrame:
    """Per ``key``, the maximal runs of days covered by valid intervals that
    overlap or touch: ``seq``, ``data_inicio``, ``data_fim``, ``n_intervals``.

    Gaps-and-islands: sorted by start, an interval opens a new run when it
    starts more than one day after the latest end seen before it. The sort is
    a range partitioning on (key, start, end, _index), so one key's intervals
    may span several partitions; each partition computes its running values
    per key, and the carry-in from earlier partitions (latest end, runs opened)
    comes from a small per-(partition, key) table. No task ever holds more
    than one range partition, however many intervals one key has.
    """
    ensure_checkpoint_dir(datas.sparkSession)
    parts = partitions or int(datas.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    v = valid_intervals(datas, start, end).select(key, "_index", F.col(start).alias("__s"), F.col(end).alias("__e"))
    order = [F.col(key).asc_nulls_first(), F.col("__s").asc(), F.col("__e").asc(), F.col("_index").asc()]
    ranged = v.repartitionByRange(parts, *order).withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)
    w = Window.partitionBy("__pid", key).orderBy("__s", "__e", "_index")
    local_prev = F.max("__e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy("__pid", key).agg(F.max("__e").alias("__pmax"))
    carry_end = ends.select("__pid", key, F.max("__pmax").over(earlier).alias("__carry_end"))
    flagged = null_safe_join(ranged, carry_end, ["__pid", key]).withColumn(
        "__prev", F.greatest(local_prev, F.col("__carry_end"))
    )
    flagged = flagged.withColumn(
        "__new", F.when(F.col("__prev").isNull() | (F.col("__s") > F.date_add(F.col("__prev"), 1)), 1).otherwise(0)
    ).checkpoint(eager=True)
    opened = flagged.groupBy("__pid", key).agg(F.sum("__new").alias("__n"))
    carry_runs = opened.select("__pid", key, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__carry_runs"))
    local_runs = F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    runs = null_safe_join(flagged, carry_runs, ["__pid", key]).withColumn(
        "seq", (local_runs + F.col("__carry_runs")).cast("int")
    )
    return runs.groupBy(key, "seq").agg(
        F.min("__s").alias("data_inicio"), F.max("__e").alias("data_fim"), F.count(F.lit(1)).alias("n_intervals")
    )


def overlapping_pairs(datas: DataFrame, key: str = "_parent_index", start: str = START, end: str = END) -> DataFrame:
    """Pairs of valid intervals of the same ``key`` sharing at least one day.

    For an overlapping pair, the interval that starts later (or the same day
    with the larger ``_index``) starts inside the other. So each interval is
    listed under the buckets its days fall in and the other side under the
    bucket of its start: an equi-join on (key, bucket) plus an exact range
    test. The work grows with interval length and output size, not with the
    square of a group.
    """
    v = valid_intervals(datas, start, end).select(key, "_index", F.col(start).alias("s"), F.col(end).alias("e"))
    spans = v.select(
        F.col(key).alias("__k"),
        F.col("_index").alias("x_index"),
        F.col("s").alias("x_s"),
        F.col("e").alias("x_e"),
        F.explode(F.sequence(_bucket(F.col("s")), _bucket(F.col("e")))).alias("__b"),
    )
    starts = v.select(
        F.col(key).alias("__k"), F.col("_index").alias("y_index"), F.col("s").alias("y_s"), F.col("e").alias("y_e"),
        _bucket(F.col("s")).alias("__b"),
    )
    pairs = spans.join(starts, ["__k", "__b"]).where(
        (F.col("y_s") >= F.col("x_s"))
        & (F.col("y_s") <= F.col("x_e"))
        & ((F.col("y_s") > F.col("x_s")) | (F.col("y_index") > F.col("x_index")))
    )
    return pairs.select(
        F.col("__k").alias(key),
        F.least("x_index", "y_index").alias("index_a"),
        F.greatest("x_index", "y_index").alias("index_b"),
        (F.datediff(F.least("x_e", "y_e"), F.greatest("x_s", "y_s")) + 1).cast("bigint").alias("overlap_dias"),
    )


def _bucket(d):
    return F.floor(F.datediff(d, F.lit(_dt.date(1970, 1, 1))) / OVERLAP_BUCKET_DAYS)


def active_days(datas: DataFrame, key: str = "_parent_index", start: str = START, end: str = END) -> DataFrame:
    """Per ``key``: valid intervals, distinct days covered and summed inclusive lengths."""
    sums = valid_intervals(datas, start, end).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.sum(F.datediff(F.col(end), F.col(start)) + 1).cast("bigint").alias("dias_somados"),
    )
    distinct = merge_intervals(datas, key, start, end).groupBy(key).agg(
        F.sum(F.datediff("data_fim", "data_inicio") + 1).cast("bigint").alias("dias_distintos")
    )
    return sums.join(distinct, key).select(key, "n_intervals", "dias_distintos", "dias_somados")


def total_duration(datas: DataFrame, key: str = "_parent_index", start: str = START, end: str = END) -> DataFrame:
    """Per ``key`` with children: sum of end minus start in days over children with
    both dates (last day not counted, reversed intervals negative); 0 if none."""
    both = F.col(start).isNotNull() & F.col(end).isNotNull()
    return datas.groupBy(key).agg(
        F.coalesce(F.sum(F.when(both, F.datediff(F.col(end), F.col(start)))), F.lit(0)).cast("bigint").alias("duracao_dias")
    )


def clipped_days(start, end, lo, hi):
    """Days of [start, end] inside [lo, hi], inclusive; 0 when disjoint, null when a date is null."""
    s, e = F.greatest(start, lo), F.least(end, hi)
    raw = F.datediff(e, s) + 1
    return F.when(start.isNull() | end.isNull(), F.lit(None)).otherwise(F.greatest(raw, F.lit(0))).cast("bigint")


def touching(start, end, lo, hi):
    """Both dates present, the start not after ``hi`` and the end not before ``lo``."""
    return start.isNotNull() & end.isNotNull() & (start <= hi) & (end >= lo)
