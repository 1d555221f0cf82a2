"""Near-duplicate documents: a Jaccard join of word n-grams by banded MinHash.

Texts with the same words count once. Each text's n-gram set gets a MinHash signature,
cut into bands. Texts that agree in a band meet in a bucket, and there their full n-gram sets
are compared. A pair that meets in several buckets is compared in the first only. A large
bucket is cut into blocks, and pairs of blocks are compared in tasks of their own, which
give counts of links per text and a spanning forest, never the pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planalytics.llm.components import components
from planalytics.llm.storage import row_key, saved
from planalytics.llm.words import mix, scan, slices, windows

#: Texts, and n-grams, that a block of a bucket holds on average at most.
BLOCK_TEXTS = 512
BLOCK_NGRAMS = 1_000_000
#: Columns of the dense matrix in which n-gram sets are compared.
MATRIX_COLUMNS = 4096


def choose_bands(similarity: float, recall: float, most_hashes: int = 80) -> tuple[int, int]:
    """Bands and rows a band that find a pair of this similarity with this chance.

    More rows let fewer unlike pairs through, so the most rows that fit are taken.
    """
    fits = [(1, most_hashes)]
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= most_hashes:
            fits.append((rows, bands))
    rows, bands = fits[-1]
    return bands, rows


def signatures(docs: DataFrame, ngram: int, bands: int, rows: int) -> DataFrame:
    """Per document: a digest of its word sequence, the number of its n-grams and a hash per band.

    A text without words has no n-grams; its digest is that of the text as it is.
    """
    draws = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32).reshape(2, -1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=1 << 20):
            words = scan(batch.column("text"))
            grams, first = windows(words, ngram)
            some = np.flatnonzero(np.diff(first))
            low = (grams >> np.uint64(32)).astype(np.uint32)
            least = np.zeros((len(some), bands * rows), np.uint32)
            if len(some):
                for k, (flip, factor) in enumerate(draws.T):
                    least[:, k] = np.minimum.reduceat((low ^ flip) * (factor | np.uint32(1)), first[some])
            key = np.zeros((len(some), bands), np.uint64)
            for k in range(rows):
                key = mix(key ^ least[:, k::rows].astype(np.uint64) + np.uint64(k + 1))
            by_text: list[np.ndarray | None] = [None] * len(batch)
            for i, own in zip(some.tolist(), key.view(np.int64)):
                by_text[i] = own
            digests = []
            for i, n in enumerate(words.counts.tolist()):
                data = words.hashes[words.first[i] : words.first[i + 1]].tobytes() if n else (batch.column("text")[i].as_py() or "").encode()
                digests.append(hashlib.blake2b(data, digest_size=16, person=b"words" if n else b"text").digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(np.diff(first)), pa.array(by_text, pa.list_(pa.int64()))],
                ["doc_id", "digest", "n_grams", "bands"],
            )

    rows_of = docs.select(F.col("doc_id").cast("long"), "text")
    return rows_of.mapInArrow(sign, "doc_id long, digest binary, n_grams long, bands array<long>")


def buckets(texts: DataFrame, folder: str) -> DataFrame:
    """Rows (bucket, left, right, side, digest): texts that share a band, by pairs of blocks.

    A bucket of one block has left = right = 0. Otherwise each text goes to one block, and
    that block meets every other: ``side`` tells which of the pair's blocks a row is from.
    """
    spots = texts.where("n_grams > 0").select("digest", "n_grams", F.posexplode("bands").alias("band", "value"))
    sizes = spots.groupBy("band", "value").agg(F.count("*").alias("n"), F.sum("n_grams").alias("grams")).where("n > 1")
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("grams") / BLOCK_NGRAMS))
    sizes = saved(sizes.select("band", "value", F.least(blocks, F.col("n")).alias("blocks")), f"{folder}/buckets")
    met = spots.join(sizes, ["band", "value"])
    own = F.pmod(F.xxhash64("digest"), F.col("blocks"))
    pairs = met.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return pairs.select("band", "value", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own", "digest")


KEY = ["band", "value", "left", "right"]


def by_group(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows of each key together, from batches sorted by the keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            key = values[:, a].tolist()
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def first_meetings(group: pa.Table) -> np.ndarray:
    """Matrix of the pairs that this bucket compares: those that met in no earlier band."""
    bands = np.stack(group["bands"].to_pylist())
    band, own = group["band"][0].as_py(), group["own"].to_numpy()
    fresh = np.triu(np.ones((len(group), len(group)), bool), 1)
    for k in range(band):
        fresh &= bands[:, k][:, None] != bands[:, k]
    if group["left"][0].as_py() != group["right"][0].as_py():
        fresh &= own[:, None] != own
    return fresh


def shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """Number of n-grams that each two sets have in common."""
    grams, member = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(grams, kind="stable")
    grams, member = grams[order], member[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]])
    column = np.cumsum(new) - 1
    common = np.bincount(column) > 1
    kept = common[column]
    column, member = (np.cumsum(common) - 1)[column[kept]], member[kept]
    total = np.zeros((len(sets), len(sets)), np.float32 if len(grams) < 1 << 24 else np.float64)
    for a in range(0, int(common.sum()), MATRIX_COLUMNS):
        lo, hi = np.searchsorted(column, [a, a + MATRIX_COLUMNS])
        part = np.zeros((len(sets), min(MATRIX_COLUMNS, int(common.sum()) - a)), total.dtype)
        part[member[lo:hi], column[lo:hi] - a] = 1
        total += part @ part.T
    return total


def forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root, len(root)).min(axis=1, initial=len(root)))
        lower = np.minimum(lower, lower[lower])
        if (lower == root).all():
            return root
        root = lower


def compare(similarity: float, ngram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that compares full n-gram sets within groups: digest, links and a linked digest per text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_group(batches, KEY):
            digests = group["digest"].to_pylist()
            fresh = first_meetings(group)
            words = scan(group["text"].combine_chunks() if group["text"].num_chunks != 1 else group["text"].chunk(0))
            grams, first = windows(words, ngram)
            sets = [np.unique(grams[a:b]) for a, b in zip(first, first[1:])]
            same = shared_ngrams(sets)
            n = np.array([len(x) for x in sets], np.float64)
            linked = fresh & (same >= similarity * (n[:, None] + n - same) - 1e-6)
            linked |= linked.T
            some = np.flatnonzero(linked.any(axis=1))
            if len(some):
                copies, root = group["n_copies"].to_numpy(), forest(linked)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([digests[i] for i in some], pa.binary()),
                        pa.array(linked[some].astype(np.int64) @ copies),
                        pa.array([digests[i] for i in root[some]], pa.binary()),
                    ],
                    ["digest", "links", "root"],
                )

    return run


def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps only the rows of a group that some pair to compare needs."""
    for group in by_group(batches, KEY):
        fresh = first_meetings(group)
        needed = fresh.any(axis=0) | fresh.any(axis=1)
        if needed.any():
            yield from group.filter(pa.array(needed)).combine_chunks().to_batches()


def near_duplicates(docs: DataFrame, folder: str, similarity: float = 0.8, ngram: int = 5, recall: float = 0.9999) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and n_copies.

    Documents are linked if the Jaccard similarity of their sets of word ``ngram``-grams is
    at least ``similarity``; a text of fewer words is one n-gram. ``class_id`` is the smallest
    doc_id that links lead to, ``n_links`` the number of other documents linked directly, and
    ``n_copies`` how many documents have the same words. Texts without words, null and empty
    ones included, are linked to identical texts only. ``folder`` holds intermediate tables.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = saved(signatures(docs, ngram, bands, rows), f"{folder}/signatures")
    copies = signed.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
    copies = saved(copies, f"{folder}/copies")
    one = signed.join(copies, (signed["doc_id"].eqNullSafe(copies["first_id"])) & (signed["digest"] == copies["digest"]), "left_semi").dropDuplicates(["digest"])
    texts = saved(one.join(copies, "digest"), f"{folder}/texts")

    light = buckets(texts, folder).join(texts.select("digest", "first_id", "n_grams", "bands", "n_copies"), "digest")
    columns = [*KEY, "own", "digest", "first_id", "n_grams", "bands", "n_copies"]
    grouped = light.select(columns).repartition(*KEY).sortWithinPartitions(*KEY)
    needed = saved(grouped.mapInArrow(with_partner, grouped.schema), f"{folder}/needed")

    source = docs.select(F.col("doc_id").cast("long").alias("source_id"), "text")
    wanted = needed.select("first_id", "digest").distinct()
    whole = source.join(wanted, source["source_id"].eqNullSafe(wanted["first_id"])).select("digest", "text")
    whole = saved(with_digest(whole).dropDuplicates(["digest"]), f"{folder}/whole")
    full = needed.join(whole, "digest").select(*columns, "text").repartition(*KEY).sortWithinPartitions(*KEY)
    links = saved(full.mapInArrow(compare(similarity, ngram), "digest binary, links long, root binary"), f"{folder}/links")

    labels = components(links.where("digest != root").select(F.col("digest").alias("a"), F.col("root").alias("b")), folder)
    degree = links.groupBy("digest").agg(F.sum("links").alias("links"))
    found = copies.join(degree, "digest", "left").join(labels.withColumnRenamed("node", "digest"), "digest", "left")
    found = saved(found.withColumn("label", F.coalesce("label", "digest")), f"{folder}/found")
    classes = found.groupBy("label").agg(F.min("first_id").alias("class_id"))
    told = saved(found.join(classes, "label").select("digest", "class_id", "n_copies", (F.coalesce("links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links")), f"{folder}/classes")
    return signed.select("doc_id", "digest").join(told, "digest").select("doc_id", "class_id", "n_links", "n_copies")


def with_digest(texts: DataFrame) -> DataFrame:
    """Rows whose text has the word sequence of their ``digest``; an id that repeats may bring others."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = scan(batch.column("text"))
            found = [hashlib.blake2b(words.hashes[a:b].tobytes(), digest_size=16, person=b"words").digest() for a, b in zip(words.first, words.first[1:])]
            yield batch.filter(pa.array([x == y for x, y in zip(found, batch.column("digest").to_pylist())], pa.bool_()))

    return texts.mapInArrow(check, "digest binary, text string")


def one_of_each(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each class of near-duplicates, that with the smallest id; all columns stay.

    Ids may repeat or be missing: documents are told apart by id and text, and a missing id
    counts as the largest. Rows that repeat both stay or go together.
    """
    found = near_duplicates(docs.select(row_key().alias("doc_id"), "text"), folder).where("n_links > 0").select(F.col("doc_id").alias("key"), "class_id").distinct()
    ids = docs.select(row_key().alias("key"), F.col("doc_id").alias("id"))
    linked = saved(found.join(ids, "key"), f"{folder}/linked")
    first = linked.groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("first"))
    others = linked.join(first, "class_id").where("key != first.key").select("key").distinct()
    return docs.join(saved(others, f"{folder}/others"), row_key() == F.col("key"), "left_anti")
