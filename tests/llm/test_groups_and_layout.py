"""Near-duplicates, packing and shards against plain versions."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from planalytics.llm import jobs, minhash_join, packing, sharding
from planalytics.llm.components import components
from planalytics.llm.storage import read_table

from .helpers import ODD_TEXTS, by_id, documents, ngrams


def plain_links(rows, similarity=0.8):
    """Number of linked documents and smallest linked id per document, by comparing all pairs."""
    sets = {i: ngrams(text) or {("text", text or "")} for i, text in rows}
    near = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]) - 1e-9} for i in sets}
    label = {i: i for i in sets}
    while True:
        lower = {i: min([label[i], *(label[j] for j in near[i])]) for i in sets}
        if lower == label:
            return {i: (label[i], len(near[i])) for i in sets}
        label = lower


def edited(rng, base, changes):
    own = list(base)
    for _ in range(changes):
        own[rng.randrange(len(own))] = f"w{rng.randrange(10**6)}"
    return " ".join(own)


@pytest.mark.parametrize("block", [512, 16])
def test_near_duplicates(spark, folder, monkeypatch, block):
    monkeypatch.setattr(minhash_join, "BLOCK_TEXTS", block)
    rng = random.Random(5)
    rows = [(i, text) for i, text in ODD_TEXTS if i is not None and i != 12]
    for group in range(12):
        base = [f"g{group}x{k}" for k in range(rng.choice([8, 60, 200]))]
        rows += [(1000 * (group + 1) + i, edited(rng, base, i % 5)) for i in range(8 if group else 60)]
    got = by_id(minhash_join.near_duplicates(documents(spark, rows), folder))
    want = plain_links(rows)
    assert {i: (x["class_id"], x["n_links"]) for i, x in got.items()} == want


def test_near_duplicates_of_odd_rows(spark, folder):
    assert minhash_join.near_duplicates(documents(spark), f"{folder}/a").count() == len(ODD_TEXTS)
    assert minhash_join.near_duplicates(documents(spark).where("false"), f"{folder}/b").count() == 0
    docs = documents(spark)
    kept = minhash_join.one_of_each(docs, f"{folder}/c")
    assert sorted(kept.columns) == sorted(docs.columns)
    assert {1, 4, 7, 8, 11, 13} <= {x["doc_id"] for x in kept.collect()}


def test_bands_reach_the_recall():
    for similarity in (0.5, 0.8, 0.9):
        bands, rows = minhash_join.choose_bands(similarity, 0.999)
        assert 1 - (1 - similarity**rows) ** bands >= 0.999 and bands * rows <= 80


def test_components_of_a_chain(spark, folder):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 9), (9, 7), (300, 301)]
    got = components(spark.createDataFrame(edges, "a long, b long"), folder).collect()
    assert {x["node"]: x["label"] for x in got} == {**{i: 100 for i in range(100, 161)}, 5: 5, 7: 5, 9: 5, 300: 300, 301: 300}


def test_packed_documents(spark, small):
    tokenizer = Tokenizer.from_file(jobs.vocabulary("byte_bpe_50k.json"))
    texts = [(i, text) for i, text in ODD_TEXTS if i not in (None, 12)]
    texts += [(1000 + x["doc_id"], x["text"]) for x in read_table(spark, small, "documents").collect()]
    pieces = packing.pack_documents(documents(spark, texts), jobs.vocabulary("byte_bpe_50k.json")).collect()
    sequences, docs = {}, {}
    for x in pieces:
        sequences.setdefault(x["sequence_id"], []).append((x["offset"], x["length"]))
        docs.setdefault(x["doc_id"], []).append(x)
    lengths = []
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == np.cumsum([0, *(n for _, n in own)]).tolist()[:-1] and len(own) <= 256
        lengths.append(sum(n for _, n in own))
    assert max(lengths) <= 2048 and all(n & (n - 1) == 0 for n in lengths)
    for i, text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own, at = sorted(docs[i], key=lambda x: x["start"]), 0
        for x in own:
            assert x["start"] == at and x["doc_tokens"] == len(ids)
            assert x["ids_crc32"] == zlib.crc32(ids[at : at + x["length"]].tobytes())
            at += x["length"]
        assert at == len(ids)


def test_whole_examples_keep_all_limits(spark):
    rng = random.Random(3)
    limits = packing.Limits(tokens=100, segments=5, loss_tokens=40)
    sizes = {i: (n := rng.randint(1, 90), min(n, rng.randint(0, 40))) for i in range(3000)}
    rows = [(i, n, loss) for i, (n, loss) in sizes.items()] + [(5000, None, None), (5001, 0, 0)]
    got = packing.pack_examples(spark.createDataFrame(rows, "example_id long, tokens long, loss_tokens long").coalesce(1), limits).collect()
    assert sorted(x["example_id"] for x in got) == sorted(x[0] for x in rows)
    used = {}
    for x in got:
        if x["sequence_id"] is not None:
            used.setdefault(x["sequence_id"], []).append(sizes[x["example_id"]])
    assert all(sum(a for a, _ in own) <= 100 and len(own) <= 5 and sum(b for _, b in own) <= 40 for own in used.values())
    least = max(sum(a for a, _ in sizes.values()) / 100, sum(b for _, b in sizes.values()) / 40, len(sizes) / 5)
    assert len(used) <= 1.1 * least
    with pytest.raises(Exception, match="over the limits"):
        packing.pack_examples(spark.createDataFrame([(1, 101, 0)], "example_id long, tokens long, loss_tokens long"), limits).collect()


def test_shards_of_equal_bytes(spark, folder):
    rng = random.Random(1)
    rows = [(i, "copied text " * 20 if i % 3 == 0 else "x" * rng.randint(0, 400)) for i in range(6000)]
    got = sharding.shard_by_bytes(documents(spark, rows), folder, shards=7).collect()
    load, slots = [0] * 7, [[] for _ in range(7)]
    assert sorted(x["doc_id"] for x in got) == list(range(6000))
    texts = dict(rows)
    for x in got:
        raw = texts[x["doc_id"]].encode()
        assert (x["size"], x["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
        load[x["shard"]] += x["size"]
        slots[x["shard"]].append(x["slot"])
    assert max(load) <= 1.02 * min(load)
    assert all(sorted(own) == list(range(len(own))) for own in slots)


def test_shards_of_odd_rows(spark, folder):
    got = sharding.shard_by_bytes(documents(spark), f"{folder}/a", shards=4).collect()
    assert len(got) == len(ODD_TEXTS)
    assert len({(x["shard"], x["slot"]) for x in got}) == len(got)
    assert sharding.shard_by_bytes(documents(spark).where("false"), f"{folder}/b").count() == 0


@pytest.mark.parametrize("tokens", range(1, 11))
def test_short_documents_leave_little_padding(tokens):
    packer = packing.Packer(packing.Limits())
    pieces = [x for k in range(5000) for x in packer.add(k, tokens, tokens)] + list(packer.finish())
    filled, parts = {}, {}
    for x in pieces:
        assert x.offset == filled.get(x.sequence, 0)
        filled[x.sequence] = x.offset + x.length
        parts.setdefault(x.item, []).append((x.start, x.length))
    for own in parts.values():
        assert sum(n for _, n in own) == tokens and sorted(own)[0][0] == 0 and len({a for a, _ in own}) == len(own)
    padding = sum(0 if n & (n - 1) == 0 else 2048 - n for n in filled.values())
    assert len(parts) == 5000 and padding < 0.01 * 5000 * tokens
