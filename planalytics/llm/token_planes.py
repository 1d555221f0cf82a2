"""Token ids of a corpus in binary files of compressed planes.

The id stream of a file is cut into blocks of a fixed number of ids. Each block
is transposed into byte planes (all lowest bytes, then all second bytes, ...) or
bit planes, and each plane is compressed by itself: the high planes of small ids
are almost constant and shrink to nothing. Layout of a file:

    magic | planes of block 0 | planes of block 1 | ... | documents | index | index size (8 bytes) | magic

The index (JSON) lists each block's place, id count and plane sizes, so that any
block can be read alone; documents is an Arrow stream of doc_id and n_tokens.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planalytics.llm.encoding import ColumnEncoder
from planalytics.llm.storage import new_file, open_input, open_output, saved, spread

MAGIC = b"IDPLANES"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def to_planes(ids: np.ndarray, kind: str) -> np.ndarray:
    """Rows are the planes of unsigned 32-bit ``ids``: 4 of bytes or 32 of packed bits."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if kind == "byte":
        return np.ascontiguousarray(octets.T)
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1, bitorder="little")


def from_planes(planes: list[bytes], n_ids: int, kind: str) -> np.ndarray:
    rows = np.stack([np.frombuffer(x, np.uint8) for x in planes])
    if kind == "bit":
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n_ids, bitorder="little").T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).reshape(-1).view("<u4")


class PlaneWriter:
    """Writes one file; holds one block of ids at a time."""

    def __init__(self, path: str, kind: str, block_ids: int, level: int):
        self.out, self.kind, self.block_ids = open_output(path), kind, block_ids
        self.pack = zstandard.ZstdCompressor(level=level)
        self.out.write(MAGIC)
        self.at, self.blocks, self.waiting, self.held = len(MAGIC), [], [], 0
        self.doc_ids: list[int | None] = []
        self.sizes: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.sizes.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.block_ids:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // self.block_ids * self.block_ids
            for i in range(0, whole, self.block_ids):
                self.write_block(ids[i : i + self.block_ids])
            self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def write_block(self, ids: np.ndarray) -> None:
        planes = [self.pack.compress(x.tobytes()) for x in to_planes(ids, self.kind)]
        self.blocks.append([self.at, len(ids), [len(x) for x in planes]])
        self.at += self.out.write(b"".join(planes))

    def close(self) -> None:
        if self.held:
            self.write_block(np.concatenate(self.waiting))
        table = pa.BufferOutputStream()
        with pa.ipc.new_stream(table, DOCUMENTS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(pa.record_batch([pa.array(self.doc_ids, pa.int64()), pa.array(self.sizes, pa.int64())], schema=DOCUMENTS))
        documents = table.getvalue().to_pybytes()
        index = json.dumps({"planes": self.kind, "blocks": self.blocks, "documents": [self.at, len(documents)]}).encode()
        self.out.write(documents + index + len(index).to_bytes(8, "little") + MAGIC)
        self.out.close()


class PlaneReader:
    """Reads one file; holds one block of ids at a time."""

    def __init__(self, path: str):
        self.file = open_input(path)
        size = self.file.size()
        tail = self.at(size - 16, 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"not a file of id planes: {path}")
        length = int.from_bytes(tail[:8], "little")
        self.index = json.loads(self.at(size - 16 - length, length))

    def at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def block(self, k: int) -> np.ndarray:
        offset, n_ids, sizes = self.index["blocks"][k]
        data, unpack, planes = self.at(offset, sum(sizes)), zstandard.ZstdDecompressor(), []
        for size in sizes:
            planes.append(unpack.decompress(data[:size]))
            data = data[size:]
        return from_planes(planes, n_ids, self.index["planes"])

    def documents(self) -> Iterator[tuple[int | None, Iterator[np.ndarray]]]:
        """Each document's id and its token ids, in parts; take all parts before the next document."""
        table = pa.ipc.open_stream(self.at(*self.index["documents"])).read_all()
        k, rest = 0, np.zeros(0, np.uint32)

        def parts(left: int) -> Iterator[np.ndarray]:
            nonlocal k, rest
            while left:
                if not len(rest):
                    rest, k = self.block(k), k + 1
                part, rest = rest[:left], rest[left:]
                left -= len(part)
                yield part

        for doc_id, n_tokens in zip(table["doc_id"].to_pylist(), table["n_tokens"].to_pylist()):
            yield doc_id, parts(n_tokens)


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int = 1, planes: str = "byte", block_ids: int = 1 << 16, level: int = 3
) -> DataFrame:
    """Encode whole texts and write their ids in ascending ``doc_id`` order under ``folder``.

    Documents are range-partitioned by id (a repeated id further by its text), one
    file a partition. Returns the manifest: file, its place in the order, token and
    document counts. Files that a lost task left behind are in no manifest. A null
    text has only the end id; null ids come first; an empty table gives no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, writer = ColumnEncoder(vocabulary), TaskContext.get().partitionId(), None
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"), end_id)):
                if writer is None:
                    path = new_file(folder, f"ids-{part:06d}", ".planes")
                    writer = PlaneWriter(path, planes, block_ids, level)
                writer.add(doc_id, ids)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_tokens": sum(writer.sizes), "n_docs": len(writer.sizes)}])

    tie = F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id"), tie).sortWithinPartitions(F.col("doc_id"), tie)
    return saved(ordered.mapInArrow(write, "part long, path string, n_tokens long, n_docs long"), f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest: doc_id, start, n_tokens and crc32 of the ids, per document.

    ``start`` counts the ids of all documents before it. The manifest has one row
    a file, so summing it in order is small work.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = row["start"], []
                for doc_id, parts in PlaneReader(row["path"]).documents():
                    n, crc = 0, 0
                    for part in parts:
                        n, crc = n + len(part), zlib.crc32(part.astype("<u4").tobytes(), crc)
                    rows.append((doc_id, start, n, crc))
                    start += n
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return spread(placed, manifest.count()).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
