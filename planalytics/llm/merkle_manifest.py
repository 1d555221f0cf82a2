"""Merkle manifest of a dataset: one root digest vouches for every row, and any row can be proven against it.

Rows are the leaves of one tree per source, in order of their ids; the roots of those trees are
the leaves of a tree of sources. Every node is the SHA-256 of up to ARITY consecutive nodes below it.

Proofs are made for many leaves at once (an octopus multiproof). Each part of up to PART
consecutive leaves works out which nodes its leaves can't give by themselves, fetches the union
of those once, derives the nodes between from its own leaves, and only then spells out each
leaf's proof. A full part so fetches a few dozen digests instead of dozens for each row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planalytics.llm.storage import is_empty, saved
from planalytics.operators.numbering import number_rows

ARITY = 16
PART = ARITY**3
#: Ids are numbered within ranges of so many values, so no task sorts a whole source.
ID_RANGE = 1 << 20
#: Name of the tree of sources. A source's own tree is named "=" and the source, or nothing for null.
TOP = "/"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


@dataclass(frozen=True)
class Manifest:
    """``leaves`` (tree, at, size, doc_id, leaf and carried columns), ``nodes`` (tree, level, at, digest) and ``sources`` (tree, source_at, n_sources)."""

    leaves: DataFrame
    nodes: DataFrame
    sources: DataFrame


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each as its UTF-8 length, a colon and its value, or a dash for null."""
    texts = [x.cast("string") for x in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``at``, the place from 0 in the row's tree by id and digest, and ``size``, the tree's number of leaves."""
    rows = rows.withColumn("range", F.floor(F.col("doc_id") / ID_RANGE))
    rows = rows.withColumn("range", F.coalesce("range", F.lit(-(1 << 62))))
    counts = rows.groupBy("tree", "range").count()
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("range")) - F.col("count")
    offsets = counts.select("tree", "range", before.alias("before"), F.sum("count").over(tree).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy("doc_id", "leaf")) - 1
    return rows.withColumn("place", place).join(offsets, ["tree", "range"]).withColumn("at", F.col("before") + F.col("place")).drop("range", "place", "before")


def grown(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """All nodes over ``leaves`` (tree, at, size, digest), and each tree's root."""
    level, here = 0, leaves
    nodes, roots = here.withColumn("level", F.lit(0)), here.where("size = 1")
    while not is_empty(more := here.where("size > 1")):
        run = F.array_sort(F.collect_list(F.struct("at", "digest")))
        above = more.groupBy("tree", F.floor(F.col("at") / ARITY).alias("above"), F.ceil(F.col("size") / ARITY).alias("size")).agg(run.alias("run"))
        joined = F.sha2(F.array_join(F.col("run.digest"), ""), 256).alias("digest")
        level += 1
        here = saved(above.select("tree", F.col("above").alias("at"), "size", joined), f"{folder}/{level}")
        nodes, roots = nodes.unionByName(here.withColumn("level", F.lit(level))), roots.unionByName(here.where("size = 1"))
    return nodes.drop("size"), roots.select("tree", "digest")


def build(docs: DataFrame, folder: str, carried: tuple[str, ...] = ()) -> Manifest:
    """Manifest of all rows of ``docs``, stored in ``folder``; columns named in ``carried`` stay with the leaves.

    Null fields are values of their own. Repeated rows are leaves of their own, and rows that share
    an id are ordered by digest. An empty table gives a manifest without leaves and root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree")
    leaf = row_digest(*[F.col(x) for x in FIELDS]).alias("leaf")
    rows = saved(docs.select(F.col("doc_id").cast("long"), tree, leaf, *carried), f"{folder}/rows")
    leaves = saved(numbered(rows), f"{folder}/leaves")
    nodes, roots = grown(leaves.select("tree", "at", "size", F.col("leaf").alias("digest")), f"{folder}/trees")
    sources = saved(number_rows(roots, [F.col("tree")], "n"), f"{folder}/sources")
    sources = sources.select("tree", "digest", (F.col("n") - 1).alias("source_at"), F.lit(sources.count()).cast("long").alias("n_sources"))
    top, _ = grown(sources.select(F.lit(TOP).alias("tree"), F.col("source_at").alias("at"), F.col("n_sources").alias("size"), "digest"), f"{folder}/top")
    return Manifest(leaves, nodes.unionByName(top), sources.drop("digest"))


def missing(known: list[int], size: int) -> Iterator[tuple[int, int]]:
    """Level and place of the fewest nodes that prove the leaves ``known`` of a tree with ``size`` leaves."""
    level, here = 0, set(known)
    while size > 1:
        above = {x // ARITY for x in here}
        yield from ((level, x) for y in above for x in range(y * ARITY, min((y + 1) * ARITY, size)) if x not in here)
        level, here, size = level + 1, above, -(-size // ARITY)


def climb(here: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> tuple[list[dict[int, tuple[str, str]]], str]:
    """For each level, what stands before and after each known node in its run; and the tree's root."""
    steps: list[dict[int, tuple[str, str]]] = []
    while size > 1:
        step, above = {}, {}
        for y in {x // ARITY for x in here}:
            places = range(y * ARITY, min((y + 1) * ARITY, size))
            run = [here[x] if x in here else fetched[len(steps), x] for x in places]
            step |= {x: ("".join(run[:k]), "".join(run[k + 1 :])) for k, x in enumerate(places) if x in here}
            above[y] = digest("".join(run))
        steps.append(step)
        here, size = above, -(-size // ARITY)
    return steps, here[0]


def wanted(parts: DataFrame) -> DataFrame:
    """The nodes that each part (tree, part, known, size, source_at, n_sources) has to fetch."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                found = [(x["tree"], *y) for y in missing(x["known"], x["size"])] + [(TOP, *y) for y in missing([x["source_at"]], x["n_sources"])]
                if found:
                    trees, levels, places = zip(*found)
                    columns = [pa.array([x["tree"]] * len(found)), pa.array([x["part"]] * len(found)), pa.array(trees), pa.array(levels, pa.int32()), pa.array(places)]
                    yield pa.RecordBatch.from_arrays(columns, ["of_tree", "part", "tree", "level", "at"])

    return parts.mapInArrow(find, "of_tree string, part long, tree string, level int, at long")


def prove(manifest: Manifest, leaves: DataFrame, received: str = "leaf") -> DataFrame:
    """Prove ``leaves``, all or some of the manifest's, against its root.

    ``received`` names the carried column with the digest of the row as it arrived. Per leaf:
    doc_id, leaf, subroot and root; proof_sha256, the SHA-256 of all its siblings' digests from the
    leaf up, left to right; folded_root, what the received digest and those siblings give; and
    verified, whether that is the root.
    """
    leaves = leaves.select("tree", F.floor(F.col("at") / PART).alias("part"), "at", "size", "doc_id", "leaf", F.col(received).alias("received"))
    parts = leaves.groupBy("tree", "part", "size").agg(F.collect_list("at").alias("known")).join(manifest.sources, "tree")
    digests = wanted(parts).join(manifest.nodes, ["tree", "level", "at"])
    one = F.struct((F.col("tree") == TOP).alias("top"), "level", "at", "digest")
    digests = digests.groupBy(F.col("of_tree").alias("tree"), "part").agg(F.collect_list(one).alias("fetched"))
    parts = parts.drop("known", "size").join(digests, ["tree", "part"], "left")
    parts = parts.toDF(*parts.columns)  # columns of their own, apart from those of the leaves they derive from

    def expand(own: pa.Table, part: pa.Table) -> pa.Table:
        rows, about = own.to_pylist(), part.to_pylist()[0]
        fetched: tuple[dict, dict] = {}, {}
        for x in about["fetched"] or []:
            fetched[x["top"]][x["level"], x["at"]] = x["digest"]
        steps, subroot = climb({x["at"]: x["leaf"] for x in rows}, fetched[0], rows[0]["size"])
        top, root = climb({about["source_at"]: subroot}, fetched[1], about["n_sources"])
        above = [next(iter(x.values())) for x in top]
        found = []
        for x in rows:
            path = [step[x["at"] // ARITY**k] for k, step in enumerate(steps)] + above
            folded = x["received"]
            for before, after in path:
                folded = digest(before + folded + after)
            proof = digest("".join(y for pair in path for y in pair))
            found.append((x["doc_id"], x["leaf"], subroot, root, proof, folded, folded == root))
        types = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], [x.split()[0] for x in PROOFS.split(", ")])

    key = ["tree", "part"]
    return leaves.groupBy(*key).cogroup(parts.groupBy(*key)).applyInArrow(expand, PROOFS)
