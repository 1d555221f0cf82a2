"""Exported submissions as nested JSON lines: one object per submission with
its repeat groups as arrays, read with a declared schema and split into the
flat main table and child tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPEAT_GROUPS = ("datas_impl", "geografia_impl", "financiamento_outro")


def export_schema(main: T.StructType, children: dict[str, T.StructType]) -> T.StructType:
    """The nested schema: the main columns plus one array of structs per repeat
    group (child columns without their keys)."""
    fields = list(main.fields)
    for group, schema in children.items():
        inner = T.StructType([f for f in schema.fields if f.name not in ("_parent_index",)])
        fields.append(T.StructField(group, T.ArrayType(inner)))
    return T.StructType(fields)


def read_submissions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Nested submissions from JSON lines under ``path``, typed by ``schema``."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def main_table(nested: DataFrame, groups=REPEAT_GROUPS) -> DataFrame:
    return nested.drop(*[g for g in groups if g in nested.columns])


def split_repeats(nested: DataFrame, group: str, key: str = "_index") -> DataFrame:
    """A repeat group as a child table: ``_parent_index``, ``position`` (0-based
    source order) and the element's fields."""
    rows = nested.select(F.col(key).alias("_parent_index"), F.posexplode(group).alias("position", "__e"))
    return rows.select("_parent_index", F.col("position").cast("int"), "__e.*")


def nest_children(main: DataFrame, children: dict[str, DataFrame], key: str = "_index") -> DataFrame:
    """The inverse: attach each child table as an array ordered by child ``_index``."""
    out = main
    for group, child in children.items():
        cols = [c for c in child.columns if c != "_parent_index"]
        agg = child.groupBy("_parent_index").agg(
            F.array_sort(F.collect_list(F.struct(*[F.col(f"`{c}`") for c in cols]))).alias(group)
        )
        out = out.join(agg.withColumnRenamed("_parent_index", key), key, "left")
    return out
