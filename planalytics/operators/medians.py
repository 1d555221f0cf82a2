"""Exact medians per group without holding a group's values in one buffer.

An exact median aggregate keeps every value of a group in one task. Here the
values are first counted per (group, value) -- a partial aggregation -- so a
group's work is bounded by its number of distinct values (days of a calendar,
say), not by its rows; a running sum of the counts in value order then finds
the middle positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grouped_median(df: DataFrame, keys: list[str], value, name: str = "median") -> DataFrame:
    """Per group of ``keys`` (null is a group): the exact median of the non-null
    ``value`` as double, the mean of the two middle values for an even count.
    Groups without values are absent."""
    v = F.col(value) if isinstance(value, str) else value
    counts = df.where(v.isNotNull()).groupBy(*keys, v.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    group = Window.partitionBy(*keys)
    running = group.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *keys, "__v", F.sum("__c").over(running).alias("__cum"), F.sum("__c").over(group).alias("__n")
    )
    lower = F.floor((F.col("__n") + 1) / 2)
    upper = F.floor(F.col("__n") / 2) + 1

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("__cum") >= position, F.col("__v"))).cast("double")

    return ranked.groupBy(*keys).agg(((value_at(lower) + value_at(upper)) / 2).alias(name))
