"""Choice labels: replacing codes with the form's labels, and label order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def field_choices(choices: DataFrame, field: str) -> DataFrame:
    """``(code, label, ordinal)`` of one field; repeated copies count once."""
    return (
        choices.where(F.col("field") == F.lit(field))
        .groupBy("code")
        .agg(F.min("label").alias("label"), F.min("ordinal").alias("ordinal"))
    )


def decode_labels(df: DataFrame, choices: DataFrame, fields, keep_codes: bool = False) -> DataFrame:
    """Replace each code column in ``fields`` by its label; unknown codes keep their text.

    With ``keep_codes`` the raw code stays in ``{field}_code``, for steps that
    test codes rather than labels. The label table is tiny, so each join is a
    broadcast hash join chosen by the planner from the file size.
    """
    present = [f for f in fields if f in df.columns]
    out = df
    for i, field in enumerate(present):
        lk = field_choices(choices, field).select(F.col("code").alias(f"__code{i}"), F.col("label").alias(f"__label{i}"))
        out = out.join(lk, F.col(field) == F.col(f"__code{i}"), "left")
    replaced = {f: F.coalesce(F.col(f"__label{i}"), F.col(f)) for i, f in enumerate(present)}
    keep = []
    for c in df.columns:
        if c in replaced:
            if keep_codes:
                keep.append(F.col(c).alias(f"{c}_code"))
            keep.append(replaced[c].alias(c))
        else:
            keep.append(F.col(f"`{c}`"))
    return out.select(*keep)


def label_with_ordinal(df: DataFrame, choices: DataFrame, field: str, label_col: str, ordinal_col: str) -> DataFrame:
    """Add the label of ``field`` (unknown codes keep the code) and the code's ordinal (null if unknown)."""
    lk = field_choices(choices, field).select(
        F.col("code").alias("__lk_code"), F.col("label").alias("__lk_label"), F.col("ordinal").alias("__lk_ord")
    )
    return (
        df.join(lk, F.col(field) == F.col("__lk_code"), "left")
        .withColumn(label_col, F.coalesce(F.col("__lk_label"), F.col(field)))
        .withColumn(ordinal_col, F.col("__lk_ord"))
        .drop("__lk_code", "__lk_label", "__lk_ord")
    )
