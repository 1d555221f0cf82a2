"""Small tables with odd rows, and plain versions of what the operators compute."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

LONG = "lorem ipsum dolor sit amet " * 8000
#: Rows made up for the tests: null and empty texts, repeated texts and rows, ties, one long text.
ODD_TEXTS = [
    (1, "One two three. Four five six seven!"),
    (2, "One  two three.\nFour five six seven!"),
    (3, "one two three four five six seven"),
    (4, None),
    (5, ""),
    (6, " \t\n"),
    (7, "!!!"),
    (8, LONG),
    (9, LONG),
    (10, LONG + "end"),
    (11, "Ünïcode wörds élan ça va très bien merci à tous"),
    (12, "a"),
    (12, "a"),
    (13, "日本語 テキスト 👩‍💻 é"),
    (None, "a row without an id"),
    (None, None),
]


def documents(spark: SparkSession, rows=ODD_TEXTS) -> DataFrame:
    """Documents with further columns whose names operators also use."""
    rows = [(i, text, "en", "src", len(text or ""), "x", 1.5, None) for i, text in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, row string, size double, `group` string").repartition(3)


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def ngrams(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    own = words(text)
    return {tuple(own[i : i + n]) for i in range(max(len(own) - n + 1, min(len(own), 1)))}


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = [x.asDict(recursive=True) for x in df.collect()]
    return {x[key]: x for x in rows}
