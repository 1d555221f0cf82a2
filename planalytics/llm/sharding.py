"""Shards of near-equal bytes by sampled splitters.

Records get a key from their text, so equal texts lie side by side. A sample of keys,
in which a record's chance grows with its size, gives quantile boundaries, and records
are range-partitioned by them. Each range is measured. An overfull one, for example one
that a widely copied text fills, is subdivided by document id, and shards above the
mean hand such parts to shards below it.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planalytics.llm.storage import saved


def splitters(records: DataFrame, ranges: int, sample_rows: int) -> list[int]:
    """Quantile boundaries of ``key`` by bytes, from about ``sample_rows`` sampled keys.

    A record is drawn with a chance in proportion to its size, by a hash, so that a
    repeated run draws the same ones.
    """
    total = records.agg(F.sum("size")).first()[0] or 1
    chance = F.pmod(F.xxhash64("key", "doc_id", F.lit(17)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = records.where(chance < F.col("size") * F.lit(sample_rows / total)).select("key", F.greatest("size", F.lit(total / sample_rows)).alias("weight"))
    sample = drawn.toPandas().sort_values("key")
    if sample.empty:
        return []
    share = (sample["weight"].cumsum() / sample["weight"].sum()).to_numpy()
    at = np.searchsorted(share, np.arange(1, ranges) / ranges)
    return sorted(set(sample["key"].iloc[np.minimum(at, len(sample) - 1)].tolist()))


def assign(parts: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Give each measured part (``range``, ``part``, ``bytes``, ``n_rows``) a shard and its first slot.

    Parts follow one another into shards at equal steps of bytes; then, as long as it
    evens them out, the fullest shard hands its best fitting part to the emptiest.
    """
    parts = parts.sort_values(["range", "part"], ignore_index=True)
    middle = parts["bytes"].cumsum() - parts["bytes"] / 2
    shard = np.minimum((middle / max(parts["bytes"].sum(), 1) * shards).astype(int), shards - 1).to_numpy()
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for k, (s, size) in enumerate(zip(shard, parts["bytes"])):
        bisect.insort(held[s], (int(size), k))
    load = [sum(x for x, _ in own) for own in held]
    for _ in range(4 * len(parts)):
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap, own = load[full] - load[empty], held[full]
        at = bisect.bisect_right(own, (gap // 2, len(parts)))
        best = min((own[i] for i in (at - 1, at) if 0 <= i < len(own) and 0 < own[i][0] < gap), key=lambda x: abs(gap - 2 * x[0]), default=None)
        if best is None:
            break
        own.remove(best)
        bisect.insort(held[empty], best)
        load[full], load[empty] = load[full] - best[0], load[empty] + best[0]
        shard[best[1]] = empty
    parts["shard"] = shard
    parts["first_slot"] = parts.groupby("shard")["n_rows"].cumsum() - parts["n_rows"]
    return parts


def shard_by_bytes(docs: DataFrame, folder: str, shards: int = 24, parts_per_shard: int = 64, part_rows: int = 1_000_000) -> DataFrame:
    """Put every record into one of ``shards`` shards of near-equal bytes.

    A record's size is its text's UTF-8 bytes plus 8. Returns doc_id, size, text_crc32,
    shard and slot; slots count from 0 without gaps in each shard. A null text has size 8
    and the crc32 of an empty one. ``folder`` holds the measured records between steps.
    What reaches the driver is the key sample and one row a part, of which there are
    ``parts_per_shard`` a shard or one for each ``part_rows`` rows.
    """
    text = F.coalesce("text", F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    records = saved(records, f"{folder}/records")
    ranges = max(shards * parts_per_shard, -(-records.count() // part_rows))
    cuts = np.array(splitters(records, ranges, 16 * ranges), np.int64)

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(np.searchsorted(cuts, keys.to_numpy(), "left"))

    records = records.withColumn("range", F.pandas_udf(find, "long")("key"))
    filled = saved(records.groupBy("range").agg(F.sum("size").alias("bytes")), f"{folder}/ranges")
    fair = max((filled.agg(F.sum("bytes")).first()[0] or 0) / ranges, 1.0)
    over = filled.select("range", F.ceil(F.col("bytes") / F.lit(fair)).alias("pieces"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("pieces")).alias("part")
    records = saved(records.join(over, "range").select("doc_id", "size", "text_crc32", "key", "range", part), f"{folder}/parts")
    measured = records.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows"))
    placed = assign(measured.toPandas(), shards)
    places = docs.sparkSession.createDataFrame(placed[["range", "part", "shard", "first_slot"]], "range long, part long, shard int, first_slot long")
    order = Window.partitionBy("range", "part").orderBy("key", "doc_id", "text_crc32")
    numbered = records.withColumn("at", F.row_number().over(order) - 1)
    return numbered.join(places, ["range", "part"]).select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("at")).alias("slot"))
