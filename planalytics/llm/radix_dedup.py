"""Exact duplicates by most-significant-digit radix partitioning of the texts' own bytes.

Texts are compared without ASCII white space. All texts start in one group per length.
A round splits every group by the next bytes of its texts, and documents leave as soon as
they are alone in their group or their text has ended: those who end together are equal.
Rounds take ever longer digits, so a text of n bytes needs about log16(n) of them. No digest
decides anything; the SHA-256 of the text is only carried to the result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planalytics.llm.storage import is_empty, saved
from planalytics.llm.words import slices

WHITE_SPACE = b" \t\n\x0b\x0c\r"
FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16
#: Bits of the bitmap that picks texts with a partner; it fits every task's memory.
MARKS = 1 << 27
CARRIED = ["row", "doc_id", "n_chars", "text_sha256"]


def squeezed(docs: DataFrame, wanted: bytes | None = None) -> DataFrame:
    """Per document: text without ASCII white space, as its number of bytes, first digit and SHA-256, and the original's code points.

    ``mark`` is a short checksum of size and digit. Given ``wanted``, a bitmap of marks, only documents
    in it come that are longer than a digit, with the ``rest`` of their bytes.
    """

    last, kind, arrow = ("mark", "long", pa.int64()) if wanted is None else ("rest", "binary", pa.binary())

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=16 << 20):
            found = []
            for row, doc_id, text in zip(*(batch.column(x).to_pylist() for x in ("row", "doc_id", "text"))):
                text = text or ""
                own = text.encode().translate(None, WHITE_SPACE)
                digit = own[:FIRST_DIGIT_BYTES]
                mark = zlib.crc32(digit, len(own) & 0xFFFFFFFF) % MARKS
                if wanted is None:
                    found.append((row, doc_id, len(text), hashlib.sha256(own).hexdigest(), len(own), digit, mark))
                elif len(own) > FIRST_DIGIT_BYTES and wanted[mark >> 3] >> (mark & 7) & 1:
                    found.append((row, doc_id, len(text), hashlib.sha256(own).hexdigest(), len(own), digit, own[FIRST_DIGIT_BYTES:]))
            if found:
                types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary(), arrow]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], [*CARRIED, "size", "digit", last])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return numbered.mapInArrow(squeeze, f"row long, doc_id long, n_chars long, text_sha256 string, size long, digit binary, {last} {kind}")


def bitmap(marks: DataFrame) -> bytes:
    """The column ``mark`` as a bitmap of MARKS bits, whatever the number of rows."""
    place = F.col("mark") + 1
    parts = marks.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = bytearray(MARKS // 8)
    for part, bits in parts.collect():
        found[(part - 1) * len(bits) : part * len(bits)] = bits
    return bytes(found)


def class_name(depth: int) -> Column:
    """Name of the group that ``next`` numbers among those of its round; null without one."""
    return F.when(F.col("next").isNotNull(), F.struct(F.lit(depth).alias("depth"), F.col("next").alias("id")))


def equal_groups(docs: DataFrame, folder: str) -> DataFrame:
    """The CARRIED columns and ``group``: null for a text without an equal, else shared by the equal ones.

    The first round needs sizes and first digits alone, so texts stay where they are. Only those
    that still have a partner then move: a bitmap of fixed size picks them where they are
    read, and the join with the groups drops what it let through in error.
    """
    heads = saved(squeezed(docs), f"{folder}/heads")
    split = heads.groupBy("size", "digit").agg(F.count("*").alias("count"), F.first("mark").alias("mark")).where("count > 1").drop("count")
    split = saved(split.withColumn("next", F.monotonically_increasing_id()), f"{folder}/groups-0")
    long = F.col("size") > FIRST_DIGIT_BYTES
    settled = heads.drop("mark").join(split.drop("mark"), ["size", "digit"], "left").where(F.col("next").isNull() | ~long)
    done = [settled.select(*CARRIED, class_name(0).alias("group"))]
    left = squeezed(docs, bitmap(split.where(long))).join(split.drop("mark"), ["size", "digit"])
    left = saved(left.select(*CARRIED, "size", F.col("next").alias("group"), "rest"), f"{folder}/rows-0")
    taken, width = FIRST_DIGIT_BYTES, FIRST_DIGIT_BYTES * DIGIT_GROWTH
    while not is_empty(left):
        digit = F.substring("rest", 1, width).alias("digit")
        split = left.select("group", "size", digit).groupBy("group", "size", "digit").count().where("count > 1").drop("count")
        split = saved(split.withColumn("next", F.monotonically_increasing_id()), f"{folder}/groups-{taken}")
        here = left.select(*CARRIED, "size", "group", "rest", digit)
        joined = here.join(split, ["group", "size", "digit"], "left")
        ended = F.col("next").isNull() | (F.col("size") <= taken + width)
        rest = F.when(~ended, F.substring("rest", width + 1, 2**31 - 1 - width)).alias("rest")
        rows = joined.select(*CARRIED, "size", F.col("next").alias("group"), class_name(taken).alias("class"), ended.alias("ended"), rest)
        rows = saved(rows, f"{folder}/rows-{taken}")
        done.append(rows.where("ended").select(*CARRIED, F.col("class").alias("group")))
        left = rows.where("not ended").select(*CARRIED, "size", "group", "rest")
        taken, width = taken + width, width * DIGIT_GROWTH
    return reduce(DataFrame.unionAll, done)


def exact_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts, the one with the most code points stays, then that with the smallest
    id; of rows that repeat both, one. Null and empty texts are equal. ``folder`` holds the
    rounds' tables.
    """
    rows = equal_groups(docs, folder)
    order = F.struct("n_chars", -F.col("doc_id"), -F.col("row"))
    best = rows.where("group is not null").groupBy("group").agg(F.max_by(F.struct("doc_id", "row"), order).alias("best"), F.count("*").alias("n"))
    best = saved(best, f"{folder}/kept")
    found = rows.join(best, "group", "left")
    alone = F.col("best").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("best.row"))).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each group of equal texts; all columns stay.

    Rows are matched by doc_id, and by text too where an id is missing or repeated.
    """
    found = saved(exact_duplicates(docs, folder), f"{folder}/decisions")
    repeated = saved(found.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), f"{folder}/repeated")
    kept = found.where("kept")
    once = docs.join(kept, "doc_id", "left_semi")
    if is_empty(repeated):
        return once
    text = F.sha2(F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE.decode(), "").cast("binary"), 256)
    known = lambda rows: rows["doc_id"].eqNullSafe(repeated["doc_id"])
    more = docs.join(repeated, known(docs), "left_semi").withColumn("text of row", text)
    more = more.join(kept, more["doc_id"].eqNullSafe(kept["doc_id"]) & (more["text of row"] == kept["text_sha256"]), "left_semi")
    more = more.dropDuplicates(["doc_id", "text of row"]).drop("text of row")
    return once.join(repeated, known(once), "left_anti").unionByName(more)
