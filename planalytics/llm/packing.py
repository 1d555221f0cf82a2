"""Packing of tokenised examples into training sequences under several limits at once.

An example is a vector: its tokens, its one segment and its loss-bearing tokens. A
sequence has a capacity for each. Sequences are filled one at a time: of a pool of
waiting examples, the one whose vector has the largest dot product with the room
left goes in next, so that examples heavy in what is still free are taken first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from planalytics.llm.encoding import ColumnEncoder

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Placed:
    """A piece of example ``item``: where it begins there, its length, its sequence and offset."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


class Packer:
    """Packs examples that arrive one by one; keeps at most ``pool`` of them waiting.

    With ``cut``, an example that doesn't fit whole may be cut to fill a sequence, and
    the last sequences take lengths that are powers of two, so nothing is padded.
    Without it every example stays whole, and one over a limit raises ValueError.
    """

    def __init__(self, limits: Limits, pool: int = 512, cut: bool = True):
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
        self.limits, self.pool, self.cut, self.sequence = limits, pool, cut, 0
        self.items: list[int] = []
        self.starts: list[int] = []
        self.sizes = np.zeros((0, 3), np.int64)
        self.new: list[tuple[int, int, int, int]] = []

    def add(self, item: int, tokens: int, loss_tokens: int) -> Iterator[Placed]:
        """Take an example in; gives the pieces of sequences that became full."""
        start, most = 0, self.limits.tokens
        if self.cut:
            while tokens - start >= most and self.limits.loss_tokens >= most:  # fills whole sequences by itself
                yield Placed(item, start, most, self.sequence, 0)
                start, self.sequence = start + most, self.sequence + 1
            loss_tokens = min(loss_tokens, tokens - start)
        elif tokens > most or loss_tokens > self.limits.loss_tokens:
            raise ValueError(f"example {item} is over the limits of a sequence")
        if tokens > start:
            self.new.append((item, start, tokens - start, loss_tokens))
        if len(self.new) >= self.pool:
            self.take_new()
            while len(self.items) > self.pool:
                yield from self.fill(self.limits.tokens)

    def take_new(self) -> None:
        self.items += [x[0] for x in self.new]
        self.starts += [x[1] for x in self.new]
        self.sizes = np.concatenate([self.sizes, np.array([(x[2], 1, x[3]) for x in self.new], np.int64).reshape(-1, 3)])
        self.new = []

    def finish(self) -> Iterator[Placed]:
        """The pieces still waiting."""
        self.take_new()
        while self.items:
            left, length = int(self.sizes[:, 0].sum()), self.limits.tokens
            if self.cut and left < length:
                length = 1 << (left.bit_length() - 1)
            yield from self.fill(length)

    def fill(self, length: int) -> Iterator[Placed]:
        """Fill one sequence of ``length`` tokens from the pool."""
        room, offset = np.minimum(self.capacity, [length, self.limits.segments, self.limits.loss_tokens]), 0
        alive, taken = np.ones(len(self.items), bool), []
        while room.min() > 0 or (room[2] == 0 and room[:2].min() > 0):
            fits = alive & (self.sizes <= room).all(axis=1)
            gain = np.where(fits, self.sizes @ (room / self.capacity**2), -1.0)
            best = int(gain.argmax()) if len(gain) else -1
            if best < 0 or gain[best] < 0:
                break
            taken.append((best, int(self.sizes[best, 0])))
            alive[best] = False
            room = room - self.sizes[best]
        total = sum(size for _, size in taken)
        end = 1 << (total.bit_length() - 1) if self.cut and room[1] == 0 and room[0] > 0 else total
        for k, size in taken:  # short examples that use up the segments end at a power of two; the rest waits on
            size = min(size, end - offset)
            if size:
                yield Placed(self.items[k], self.starts[k], size, self.sequence, offset)
                offset += size
                self.starts[k] += size
                self.sizes[k] -= [size, 0, min(size, int(self.sizes[k, 2]))]
            alive[k] = self.sizes[k, 0] > 0
        part = min(int(room[0]), int(room[2])) if self.cut and room[1] > 0 else 0
        if part and alive.any():  # the largest example left gives up its beginning
            k = int(np.where(alive, self.sizes[:, 0], -1).argmax())
            part = min(part, int(self.sizes[k, 0]))
            yield Placed(self.items[k], self.starts[k], part, self.sequence, offset)
            self.starts[k] += part
            self.sizes[k] -= [part, 0, min(part, int(self.sizes[k, 2]))]
            alive[k] = self.sizes[k, 0] > 0
        self.items = [x for x, y in zip(self.items, alive) if y]
        self.starts = [x for x, y in zip(self.starts, alive) if y]
        self.sizes, self.sequence = self.sizes[alive], self.sequence + 1


def pack_texts(batches: Iterator[pa.RecordBatch], encoder: ColumnEncoder, end_id: int, packer: Packer, base: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``PIECES`` for batches of doc_id and text; sequences are numbered from ``base``."""
    held: dict[int, list] = {}  # documents with ids left to place: doc_id, ids, number left
    count = 0

    def rows(pieces: Iterator[Placed]) -> Iterator[tuple]:
        for x in pieces:
            doc = held[x.item]
            crc = zlib.crc32(doc[1][x.start : x.start + x.length].astype("<u4").tobytes())
            yield doc[0], x.start, x.length, crc, len(doc[1]), base + x.sequence, x.offset
            doc[2] -= x.length
            if not doc[2]:
                del held[x.item]

    def table(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], [x.split()[0] for x in PIECES.split(", ")])

    for batch in batches:
        found = []
        for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"), end_id)):
            held[count] = [doc_id, tokens, len(tokens)]
            found += rows(packer.add(count, len(tokens), len(tokens)))
            count += 1
        if found:
            yield table(found)
    if found := list(rows(packer.finish())):
        yield table(found)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, limits: Limits = Limits()) -> DataFrame:
    """Encode whole texts and pack all their ids into sequences, one row per piece.

    Every task packs the documents it reads, so nothing is shuffled, and only its last
    few sequences are shorter than the limit: their lengths are powers of two. All ids
    bear loss. A null or empty text is its end id alone. Sequence ids are unique but not
    gapless, like Spark's increasing ids. An empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ColumnEncoder(vocabulary, most_pieces=50_000, group_bytes=4 << 20)  # small, as each core has one
        return pack_texts(batches, encoder, end_id, Packer(limits), TaskContext.get().partitionId() << 33)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Assign whole instruction examples (example_id, tokens, loss_tokens) to sequences.

    Nothing is cut: rows are example_id, sequence_id and offset. Null counts as 0
    tokens; an example without tokens takes no room and has null sequence and offset.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base = Packer(limits, cut=False), TaskContext.get().partitionId() << 33
        names: dict[int, int] = {}
        count = 0

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["example_id", "sequence_id", "offset"])

        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if not row["tokens"]:
                    found.append((row["example_id"], None, None))
                    continue
                names[count] = row["example_id"]
                found += [(names.pop(x.item), base + x.sequence, x.offset) for x in packer.add(count, row["tokens"], row["loss_tokens"] or 0)]
                count += 1
            if found:
                yield table(found)
        if found := [(names.pop(x.item), base + x.sequence, x.offset) for x in packer.finish()]:
            yield table(found)

    return examples.select("example_id", "tokens", "loss_tokens").mapInArrow(pack, "example_id long, sequence_id long, offset long")
