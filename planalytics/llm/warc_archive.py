"""WARC archives whose records are compressed one by one with a shared Zstandard dictionary.

Each file begins with a skippable frame that holds the dictionary, trained on the first
records of that file. Every record is a frame of its own, so any can be read alone, and the
dictionary makes up for the little that a short record offers to compress. A payload
that was archived before becomes a revisit record, which refers to it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planalytics.llm.storage import new_file, open_input, open_output, saved, spread

#: Magic number of the skippable frame for dictionaries in compressed WARC files.
DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
DICTIONARY_BYTES = 64 << 10
#: Bytes of records that the dictionary of a file is trained on.
SAMPLE_BYTES = 4 << 20
READ_BYTES = 1 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the HTTP header, with the payload's size, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{PAGE}{'' if page_id is None else page_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", f"<{PAGE}{refers_to}>")]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + body + b"\r\n\r\n"


def train(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from sample records; too few to train on serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class ArchiveWriter:
    def __init__(self, path: str, level: int):
        self.out, self.level, self.waiting, self.held, self.pack, self.count = open_output(path), level, [], 0, None, 0

    def add(self, record: bytes) -> None:
        self.count += 1
        if self.pack:
            self.out.write(self.pack.compress(record))
            return
        self.waiting.append(record)
        self.held += len(record)
        if self.held >= SAMPLE_BYTES:
            self.begin()

    def begin(self) -> None:
        words = train(self.waiting)
        data = words.as_bytes()
        self.out.write(DICTIONARY_FRAME + len(data).to_bytes(4, "little") + data)
        self.pack = zstandard.ZstdCompressor(level=self.level, dict_data=words)
        for x in self.waiting:
            self.out.write(self.pack.compress(x))
        self.waiting = []

    def close(self) -> None:
        if not self.pack:
            self.begin()
        self.out.close()


def read_records(path: str) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    with open_input(path) as file:
        if file.read(4) != DICTIONARY_FRAME:
            raise ValueError(f"no dictionary frame: {path}")
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(int.from_bytes(file.read(4), "little"))))
        data = file.read(READ_BYTES)
        while data:
            frame, parts = unpack.decompressobj(), []
            while True:
                parts.append(frame.decompress(data))
                if frame.eof:
                    break
                data = file.read(READ_BYTES)
                if not data:
                    raise ValueError(f"cut off within a record: {path}")
            yield b"".join(parts)
            data = frame.unused_data or file.read(READ_BYTES)


def parse(data: bytes) -> dict:
    """What a record says of its page; a response's digest must be that of its payload."""
    head, _, body = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, rest = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and (len(rest) != size or hashlib.sha256(rest).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix(PAGE)) else None
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}


READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, level: int = 3) -> DataFrame:
    """Archive every page (page_id, url, html) under ``folder``; returns the manifest: path and records.

    Of equal payloads of at least ``least_bytes``, that with the smallest page_id is the
    response and the others revisit it; shorter ones are all responses. A null html is an
    empty payload, a null url gives no target. A page without an id, or whose row is
    repeated, is never turned into a revisit of itself. An empty table gives no files.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    first = payloads.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    first = saved(first.where("n > 1").drop("n"), f"{folder}/repeated")
    placed = payloads.join(first, "digest", "left")
    refers_to = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, path = None, new_file(folder, f"pages-{TaskContext.get().partitionId():06d}", ".warc.zst")
        for batch in batches:
            ids, urls, digests, refers = (batch.column(k).to_pylist() for k in ("page_id", "url", "digest", "refers_to"))
            for page_id, url, payload, digest, to in zip(ids, urls, batch.column("payload"), digests, refers):
                writer = writer or ArchiveWriter(path, level)
                writer.add(record(page_id, url, payload.as_py(), digest, to))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": writer.count}])

    found = placed.select("page_id", "url", "payload", "digest", refers_to).mapInArrow(write, "path string, records long")
    return saved(found, f"{folder}/manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per archived record: page_id, payload_bytes, payload_digest, record_type and refers_to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                for x in read_records(path):
                    rows.append(parse(x))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spread(manifest.select("path"), manifest.count()).mapInArrow(read, READ)
