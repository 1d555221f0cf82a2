"""Hard negatives for contrastive training: rows of another label that score close below an anchor's positives.

Anchors meet all rows in blocks, as matrix products within tasks; a block passes on only the
pairs that can still be in the result. Those are shuffled by anchor and sorted within partitions by
(anchor, descending score, id). One pass over each sorted partition then suffices: a positive opens
a window of scores, and the negatives that follow go to the windows that hold them until
these are full. No anchor's pairs are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planalytics.llm.storage import file_system, saved

#: Rows that a task holds at a time, and scores that it computes at a time.
BLOCK_ROWS, BLOCK_SCORES = 1 << 15, 1 << 21
#: Integers up to here are exact as doubles.
EXACT = float(1 << 53)
LONGEST = (1 << 63) - 1
PAIRS = "anchor_id long, vec_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Mining:
    """What to look for: so many positives an anchor and negatives a positive, whose scores
    lie between ``least`` and ``most`` percent of the positive's."""

    positives: int = 5
    negatives: int = 10
    least: int = 30
    most: int = 90
    scale: int = 256

    def window(self, score: int) -> tuple[int, int]:
        """Smallest and largest score of a negative beside a positive's ``score``."""
        return -(-self.least * score // 100), self.most * score // 100


@dataclass
class Block:
    """Rows in order of their ids, with whole-numbered vectors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: list = field(default_factory=list)

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, scale: int) -> Block:
        rows = rows.sort_by("vec_id")
        column = rows.column("embedding")
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
        vectors = np.zeros((len(lengths), int(lengths.max(initial=0))))
        vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
        positives = rows.column("positives").to_pylist() if "positives" in rows.schema.names else []
        return cls(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), vectors, positives)


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: as doubles where these hold them and a row number beside, else as Python integers."""
    width = min(anchors.shape[1], rows.shape[1])
    a, b = anchors[:, :width], rows[:, :width]
    longest = [float(np.sqrt((x * x).sum(axis=1).max(initial=0))) for x in (a, b)]
    if longest[0] * longest[1] * (len(rows) + 1) < EXACT / 2:
        return a @ b.T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -LONGEST, LONGEST)


def best(found: np.ndarray, allowed: np.ndarray, most: int) -> np.ndarray:
    """Flat places of each line's ``most`` highest allowed scores; of equal ones the first count."""
    n = found.shape[1]
    keys = np.where(allowed, found * n + np.arange(n - 1, -1, -1), -np.inf)
    at = np.argpartition(keys, n - most, axis=1)[:, n - most :] if n > most else np.broadcast_to(np.arange(n), keys.shape)
    flat = at + np.arange(len(keys))[:, None] * n
    return flat[np.take_along_axis(keys, at, axis=1) > -np.inf]


def best_positives(anchors: Block, rows: Block, found: np.ndarray, mining: Mining) -> np.ndarray:
    allowed = (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids)
    return best(found, allowed, mining.positives)


def best_negatives(anchors: Block, rows: Block, found: np.ndarray, mining: Mining) -> np.ndarray:
    """The best of every positive's window."""
    other, chosen = anchors.labels[:, None] != rows.labels, [np.zeros(0, np.int64)]
    for k in range(max(map(len, anchors.positives), default=0)):
        limits = [mining.window(x[k]["score"]) if k < len(x) else (1, 0) for x in anchors.positives]
        low, high = (np.array(x, found.dtype)[:, None] for x in zip(*limits))
        chosen.append(best(found, other & (found >= low) & (found <= high), mining.negatives))
    return np.unique(np.concatenate(chosen))


def read_anchors(path: str, rows: int) -> Iterator[pa.RecordBatch]:
    """Stored anchors, a few at a time."""
    system, inner = file_system(path)
    stored = ds.dataset(inner, filesystem=system, format="parquet")
    yield from (x for x in stored.to_batches(batch_size=rows, batch_readahead=1, fragment_readahead=1) if len(x))


def candidates(rows: DataFrame, anchors: str, choose: Callable, mining: Mining) -> DataFrame:
    """Pairs of the anchors stored at ``anchors`` with ``rows`` that ``choose`` picks from each block's scores."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= BLOCK_ROWS:
                yield Block.of(pa.Table.from_batches(held), mining.scale)
                held, count = [], 0
        if count:
            yield Block.of(pa.Table.from_batches(held), mining.scale)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for batch in read_anchors(anchors, max(1, BLOCK_SCORES // len(block.ids))):
                own = Block.of(pa.Table.from_batches([batch]), mining.scale)
                found = scores(own.vectors, block.vectors)
                chosen = choose(own, block, found, mining)
                line, at = np.divmod(chosen, len(block.ids))
                columns = [own.ids[line], block.ids[at], found.reshape(-1)[chosen].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["anchor_id", "vec_id", "score"])

    return rows.mapInArrow(pair, PAIRS)


def open_windows(mining: Mining) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over pairs sorted by (anchor, descending score, positives first, id)."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []  # open windows: positive's id and score, least score, largest score, negatives so far
        for batch in batches:
            found = []
            for anchor_id, vec_id, score, negative in zip(*(batch.column(x).to_pylist() for x in ("anchor_id", "vec_id", "score", "negative"))):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not negative:
                    windows.append([vec_id, score, *mining.window(score), 0])
                    continue
                for x in windows:
                    if x[2] <= score <= x[3]:
                        x[4] += 1
                        found.append((anchor, x[0], x[4], vec_id, x[1], score))
                windows = [x for x in windows if x[4] < mining.negatives and score >= x[2]]
            if found:
                types = [pa.int32() if k == 2 else pa.int64() for k in range(6)]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], [x.split()[0] for x in NEGATIVES.split(", ")])

    return stream


def mine(rows: DataFrame, is_anchor: Column, folder: str, mining: Mining = Mining()) -> DataFrame:
    """Per anchor and positive, the highest-scoring rows of other labels in the positive's window.

    ``rows`` has vec_id, label and embedding. A score is the inner product of vectors whose
    components x became floor(scale * x); ties go to the smaller vec_id. A positive is one of the
    anchor's best rows of its own label. Rows without id, label or vector, or with a null or
    non-finite component, take no part. A shorter vector counts as continued by zeros. Rows that
    repeat an id each count as positives and negatives, never for the anchor of that id, of which
    there is one. Scores beyond a long count as the longest one. ``folder`` holds the stored steps.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    whole = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where("vec_id is not null and label is not null").where(usable)
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // (4 * BLOCK_ROWS)))
    whole = saved(whole.repartition(tasks, "vec_id"), f"{folder}/rows")

    anchors = whole.where(is_anchor).groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    anchors = saved(anchors, f"{folder}/anchors")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    pairs = candidates(whole, f"{folder}/anchors", best_positives, mining)
    positives = saved(pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= mining.positives).drop("place"), f"{folder}/positives")

    held = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("score")).alias("positives"))
    saved(anchors.join(held, "vec_id"), f"{folder}/windows")
    negatives = candidates(whole, f"{folder}/windows", best_negatives, mining)
    both = positives.withColumn("negative", F.lit(False)).unionByName(negatives.withColumn("negative", F.lit(True)))
    both = both.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    return both.mapInArrow(open_windows(mining), NEGATIVES)
