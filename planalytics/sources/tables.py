"""Reading the plan's tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_NAMES = (
    "submissions",
    "datas_impl",
    "geografia_impl",
    "financiamento_outro",
    "submission_payloads",
    "choices",
    "form_catalogue",
    "published_files",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table, stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def optional_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """The table if it exists, else an empty DataFrame with ``schema``.

    A form without a repeat group exports no table for it; joins against the
    empty typed table then give null columns instead of failing.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


@dataclass
class PlanTables:
    """The tables one folder holds, read lazily on first use."""

    spark: SparkSession
    folder: str
    _read: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        """The table, read once: later uses share one scan node, so Spark can
        reuse exchanges of identical subplans."""
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.folder, name)
        return self._read[name]

    @property
    def submissions(self) -> DataFrame:
        return self.table("submissions")

    @property
    def datas(self) -> DataFrame:
        return self.table("datas_impl")

    @property
    def geography(self) -> DataFrame:
        if "geografia_impl" not in self._read:
            self._read["geografia_impl"] = optional_table(self.spark, self.folder, "geografia_impl", GEOGRAPHY_SCHEMA)
        return self._read["geografia_impl"]

    @property
    def funding(self) -> DataFrame:
        return self.table("financiamento_outro")

    @property
    def payloads(self) -> DataFrame:
        return self.table("submission_payloads")

    @property
    def choices(self) -> DataFrame:
        return self.table("choices")

    @property
    def catalogue(self) -> DataFrame:
        return self.table("form_catalogue")

    @property
    def published_files(self) -> DataFrame:
        return self.table("published_files")


GEOGRAPHY_SCHEMA = T.StructType(
    [
        T.StructField("_index", T.LongType(), False),
        T.StructField("_parent_index", T.LongType(), False),
        T.StructField("geo_nome_geo_label", T.StringType()),
        T.StructField("meta_geo", T.DoubleType()),
    ]
)


def conform_schema(df: DataFrame, columns) -> DataFrame:
    """Add each ``(name, type)`` column that ``df`` lacks as a typed null.

    Columns already present are never replaced.
    """
    present = set(df.columns)
    missing = {name: F.lit(None).cast(dtype) for name, dtype in columns if name not in present}
    return df.withColumns(missing) if missing else df


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double or float column of ``df``."""
    fixes = {
        f.name: F.nanvl(F.col(f"`{f.name}`"), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def select_columns(df: DataFrame, names, strict: bool = False) -> DataFrame:
    """Project ``names`` in order, each once; missing names are skipped unless ``strict``."""
    seen, keep = set(), []
    for name in names:
        if name in seen:
            continue
        seen.add(name)
        if name in df.columns:
            keep.append(name)
        elif strict:
            raise ValueError(f"column {name!r} is absent")
    return df.select(*[F.col(f"`{n}`") for n in keep])
