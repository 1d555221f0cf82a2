"""Benchmark passages in documents, by a prefix-filtered join of word windows.

A benchmark item's windows are its runs of 13 words, or all its words if it has fewer.
A document can only contain a window if it has the window's rarest word, so windows are
looked up by that word alone: its place in the document fixes where the window would begin
(positional bound), and the window must end within the document (length bound). Only then
are all its words compared. Rarity is the word's count over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planalytics.llm.storage import row_key, saved
from planalytics.llm.words import mix, scan, slices

WINDOW_WORDS = 13
#: Bytes of benchmark text that are sent to every task at once; more are taken block by block.
BLOCK_BYTES = 8 << 20
FOUND = "doc_id long, row long, n_words long, spans array<struct<start:long,stop:long>>, items array<string>"


@dataclass
class Lookup:
    """Windows of equal length and equal place of their rarest word, by a hash of all their words."""

    size: int
    offset: int
    rarest: np.ndarray
    keys: np.ndarray
    words: np.ndarray
    items: list[list[str]]


def combined(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    weights = mix(np.arange(1, rows.shape[1] + 1, dtype=np.uint64))
    return mix((rows * weights).sum(axis=1, dtype=np.uint64))


def item_windows(item_ids: list, texts: pa.Array, size: int) -> dict[bytes, tuple[np.ndarray, set[str]]]:
    """Distinct windows of the items, each with its words and the ids of the items that have it."""
    words, found = scan(texts), {}
    for k, item in enumerate(item_ids):
        own = words.hashes[words.first[k] : words.first[k + 1]]
        for i in range(max(len(own) - size + 1, min(len(own), 1))):
            window = own[i : i + size]
            found.setdefault(window.tobytes(), (window, set()))[1].add(str(item))
    return found


def word_counts(docs: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """How often each wanted word (hash, sorted) occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in slices(batches):
            hashes = scan(batch.column("text")).hashes
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            total += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    return dict(zip(wanted[found["word"].to_numpy(np.int64)].tolist(), found["n"].tolist()))


def lookups(windows: dict[bytes, tuple[np.ndarray, set[str]]], counts: dict[int, int]) -> list[Lookup]:
    """Windows by length and place of their rarest word; those with a word no document has are left out."""
    by: dict[tuple[int, int], list[tuple[np.ndarray, set[str]]]] = {}
    for words, items in windows.values():
        n = [counts.get(x, 0) for x in words.tolist()]
        if min(n):
            by.setdefault((len(words), int(np.argmin(n))), []).append((words, items))
    out = []
    for (size, offset), found in by.items():
        rows = np.stack([x for x, _ in found])
        keys = combined(rows)
        order = np.argsort(keys)
        out.append(Lookup(size, offset, np.unique(rows[:, offset]), keys[order], rows[order], [sorted(found[i][1]) for i in order]))
    return out


def contained(docs: DataFrame, lookup: list[Lookup]) -> DataFrame:
    """Per document: its words, the spans of words that windows cover, and the items found."""
    rare = np.unique(np.concatenate([x.rarest for x in lookup])) if lookup else np.zeros(0, np.uint64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = scan(batch.column("text"))
            hashes, text, hits = words.hashes, words.text, {}
            at = np.searchsorted(rare, hashes)
            places = np.flatnonzero(rare[np.minimum(at, len(rare) - 1)] == hashes) if len(rare) else at[:0]
            for x in lookup:
                own = x.rarest[np.minimum(np.searchsorted(x.rarest, hashes[places]), len(x.rarest) - 1)] == hashes[places]
                starts = places[own] - x.offset
                inside = (starts >= words.first[text[places[own]]]) & (starts + x.size <= words.first[text[places[own]] + 1])
                starts = starts[inside]
                rows = hashes[starts[:, None] + np.arange(x.size)]
                k = np.minimum(np.searchsorted(x.keys, combined(rows)), len(x.keys) - 1)
                same = (x.words[k] == rows).all(axis=1)
                for start, window in zip(starts[same].tolist(), k[same].tolist()):
                    doc = int(text[start])
                    spans, items = hits.setdefault(doc, ([], set()))
                    spans.append({"start": start - int(words.first[doc]), "stop": start - int(words.first[doc]) + x.size})
                    items.update(x.items[window])
            none = ([], set())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row"),
                    pa.array(words.counts.astype(np.int64)),
                    pa.array([hits.get(i, none)[0] for i in range(len(batch))], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                    pa.array([sorted(hits.get(i, none)[1]) for i in range(len(batch))], pa.list_(pa.string())),
                ],
                ["doc_id", "row", "n_words", "spans", "items"],
            )

    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(find, FOUND)


def covered(spans: F.Column) -> F.Column:
    """Number of words that any of the spans covers."""
    state = lambda total, reached: F.struct(total.alias("total"), reached.alias("reached"))
    add = lambda x, y: state(x["total"] + F.greatest(F.lit(0), y["stop"] - F.greatest(y["start"], x["reached"])), F.greatest(x["reached"], y["stop"]))
    zero = F.lit(0).cast("long")
    return F.aggregate(F.array_sort(spans), state(zero, zero), add, lambda x: x["total"])


def contamination(docs: DataFrame, benchmark: DataFrame, folder: str, size: int = WINDOW_WORDS, words_per_hit: int = 20) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated.

    ``n_hit`` counts words inside any occurrence of a benchmark window; a document is
    contaminated if it has any, and at most ``words_per_hit`` words for each. items_sha256 is that of
    the found item ids, sorted and comma-joined. Null texts have no words; null item ids are
    called "None"; an empty benchmark contaminates nothing. A benchmark larger than
    BLOCK_BYTES is matched block by block, each against all documents.
    """
    size_of = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    blocks = 1 + (benchmark.agg(F.sum(size_of)).first()[0] or 0) // BLOCK_BYTES
    found = None
    for k in range(blocks):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select("item_id", "text").toArrow()
        texts = block["text"].combine_chunks()
        windows = item_windows(block["item_id"].to_pylist(), texts if isinstance(texts, pa.Array) else pa.array([], pa.string()), size)
        vocabulary = np.unique(np.concatenate([x for x, _ in windows.values()])) if windows else np.zeros(0, np.uint64)
        counts = word_counts(docs, vocabulary) if len(vocabulary) else {}
        part = contained(docs, lookups(windows, counts))
        found = part if found is None else found.unionAll(saved(part.where(F.size("items") > 0), f"{folder}/block-{k}"))
    if blocks > 1:
        every = lambda column: F.flatten(F.collect_list(column)).alias(column)
        found = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), every("spans"), every("items"))

    items = F.array_sort(F.array_distinct("items"))
    told = found.select("doc_id", "n_words", covered(F.col("spans")).alias("n_hit"), items.alias("items"))
    tainted = (F.col("n_hit") > 0) & (words_per_hit * F.col("n_hit") >= F.col("n_words"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return told.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), tainted.alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that no benchmark passage contaminates; all columns stay.

    Documents are told apart by id and text, as ids may repeat or be missing.
    """
    found = contamination(docs.select(row_key().alias("doc_id"), "text"), benchmark, folder)
    tainted = saved(found.where("contaminated").select(F.col("doc_id").alias("key")).distinct(), f"{folder}/tainted")
    return docs.join(tainted, row_key() == F.col("key"), "left_anti")
