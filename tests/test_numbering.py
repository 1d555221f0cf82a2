"""The scalable numbering helpers agree with plain window functions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from planalytics.operators.numbering import number_by_index, number_rows, number_rows_by_key, number_within


def _data(spark):
    # one hot group holding most rows, a null group and small groups
    rows = [(i, "hot" if i % 3 else None if i % 7 == 0 else f"g{i % 5}", (i * 7919) % 101) for i in range(1, 3000)]
    return spark.createDataFrame(rows, "_index long, grp string, v int")


def test_number_rows_matches_window(spark):
    df = _data(spark)
    got = number_rows(df, [F.col("v").asc(), F.col("_index").desc()], "n", partitions=5)
    want = df.withColumn("w", F.row_number().over(Window.orderBy(F.col("v").asc(), F.col("_index").desc())))
    joined = got.join(want, "_index")
    assert joined.where("n <> w").count() == 0 and got.count() == df.count()


def test_number_within_matches_window(spark):
    df = _data(spark)
    got = number_within(df, ["grp"], [F.col("v").asc(), F.col("_index").asc()], "n", partitions=4)
    w = Window.partitionBy("grp").orderBy(F.col("v").asc(), F.col("_index").asc())
    want = df.withColumn("w", F.row_number().over(w))
    assert got.join(want, "_index").where("n <> w").count() == 0


def test_number_by_index_matches_window(spark):
    df = _data(spark)
    got = number_by_index(df, "_index", ["grp"], "n", bucket=64)
    want = df.withColumn("w", F.row_number().over(Window.partitionBy("grp").orderBy("_index")))
    assert got.join(want, "_index").where("n <> w").count() == 0
    flat = number_by_index(df, "_index", [], "n", bucket=100)
    assert flat.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 2999, 2999)


def test_number_rows_by_key_matches_window(spark):
    df = _data(spark).withColumn("wide", F.repeat(F.lit("text "), 50))
    got = number_rows_by_key(df, "_index", ["grp", "v"], [F.col("grp").asc_nulls_last(), F.col("v").desc(), F.col("_index").asc()], "n", partitions=6)
    want = df.withColumn("w", F.row_number().over(Window.orderBy(F.col("grp").asc_nulls_last(), F.col("v").desc(), F.col("_index").asc())))
    assert got.columns == [*df.columns, "n"]
    assert got.join(want.select("_index", "w"), "_index").where("n <> w").count() == 0 and got.count() == df.count()
