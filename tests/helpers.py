"""Building small literal tables with the stored tables' schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def schema_of(spark: SparkSession, folder: str, name: str):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).schema


def literal_table(spark: SparkSession, folder: str, name: str, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; absent columns are null."""
    schema = schema_of(spark, folder, name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def write_tables(spark: SparkSession, folder: str, out: str, tables: dict[str, list[dict]]) -> str:
    """Write literal tables (and empty copies of the others) as a table folder."""
    from planalytics.sources.tables import TABLE_NAMES

    for name in TABLE_NAMES:
        rows = tables.get(name, [])
        literal_table(spark, folder, name, rows).coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out
