"""Token files, exact duplicates, contamination and personal data against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from planalytics.llm import decontaminate, jobs, packing, personal_data, radix_dedup, token_planes
from planalytics.llm.encoding import ColumnEncoder, Encoder
from planalytics.llm.storage import read_table

from .helpers import ODD_TEXTS, by_id, documents, words


def ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(jobs.vocabulary(name)).encode(text or "", add_special_tokens=False).ids + [1]


def crc(found: list[int]) -> int:
    return zlib.crc32(np.array(found, "<u4").tobytes())


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_files_round_trip(spark, folder, planes):
    manifest = token_planes.write_token_files(documents(spark), folder, jobs.vocabulary("word_bpe_49k.json"), planes=planes, block_ids=1000)
    got = sorted((x["start"], x["doc_id"], x["n_tokens"], x["ids_crc32"]) for x in token_planes.read_token_files(manifest).collect())
    assert [x[1] for x in got] == sorted((x[0] for x in ODD_TEXTS), key=lambda x: (x is not None, x))
    want = sorted(((i is not None, i or 0, len(y), crc(y)) for i, text in ODD_TEXTS for y in [ids("word_bpe_49k.json", text)]))
    assert sorted((x[1] is not None, x[1] or 0, *x[2:]) for x in got) == want
    ends = np.cumsum([x[2] for x in got]).tolist()
    assert [x[0] for x in got] == [0, *ends[:-1]]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("most_words", [0, 5, 40, 500_000])
def test_forgotten_words_are_encoded_alike(vocabulary, most_words):
    path = jobs.vocabulary(vocabulary)
    plain, remembering = Tokenizer.from_file(path), Encoder(path, most_words)
    texts = [text for _, text in ODD_TEXTS if text] + ["new words, then old words", "words. words, words\nwords élan élan!", "old  words\n\n then  (new)"]
    for text in texts * 3:
        assert remembering.encode(text, 1).tolist() == plain.encode(text, add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("limits", [(500_000, 8 << 20), (20, 300)])
def test_columns_are_encoded_like_single_texts(vocabulary, limits):
    # Made-up texts: parts that are hard to tell apart, in random order.
    parts = ["word", "Élan", "×", "'s", "n't", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u3000", "\x1c", "2024", "½", "\u0301", "\u0338", "="]
    parts += ["<|endoftext|>", "<", "|", "_", "...", "(", "“", "漢字", "Привет", "İ", "ΑΣ", "º", "🙂", "\u1112", "\u1161", "\x00", "long" * 40 + "'"]
    mixed = random.Random(5)
    texts = ["".join(mixed.choices(parts, k=mixed.randint(0, 12))) for _ in range(3000)] + [None, "", *(text for _, text in ODD_TEXTS), None]
    plain = Tokenizer.from_file(jobs.vocabulary(vocabulary))
    want = [x.ids + [1] for x in plain.encode_batch([x or "" for x in texts], add_special_tokens=False)]
    column = pa.array(["not asked for", *texts])[1:]
    assert [x.tolist() for x in ColumnEncoder(jobs.vocabulary(vocabulary), *limits).encode(column, 1)] == want


def test_a_word_is_merged_once_whatever_surrounds_it():
    encoder, merged = ColumnEncoder(jobs.vocabulary("word_bpe_49k.json")), []
    merge = encoder.merge
    encoder.merge = lambda x: merged.append(x) or merge(x)
    for _ in range(2):
        list(encoder.encode(pa.array(["Harvest, harvest. (harvest)\nHarvest!", "harvest-harvest, HARVEST"]), 1))
    assert len(merged) == len(set(merged)) and sum("harvest" in x for x in merged) == 1


def test_packing_encodes_a_word_once_whatever_surrounds_it():
    encoder, asked = ColumnEncoder(jobs.vocabulary("byte_bpe_50k.json")), []
    merge, whole = encoder.merge, encoder.tokenizer
    encoder.merge = lambda x: asked.append(x) or merge(x)
    encoder.tokenizer = SimpleNamespace(encode=lambda x, **options: asked.append(x) or whole.encode(x, **options))
    texts = ["Harvest, (harvest) harvest.", "harvest-harvest; HARVEST", None, "(harvest)\nharvest!"]
    batches = [pa.RecordBatch.from_pydict({"doc_id": [7 + i], "text": pa.array([x], pa.string())}) for i, x in enumerate(texts)]
    packed = packing.pack_texts(iter(batches), encoder, 1, packing.Packer(packing.Limits()), 50)
    rows = sorted((x for batch in packed for x in batch.to_pylist()), key=lambda x: (x["doc_id"], x["start"]))
    assert sum("harvest" in x for x in asked) == 2  # with a space before it and without
    for i, text in enumerate(texts):
        want, own = ids("byte_bpe_50k.json", text), [x for x in rows if x["doc_id"] == 7 + i]
        assert sum(x["length"] for x in own) == len(want) and all(x["sequence_id"] >= 50 for x in own)
        assert [x["ids_crc32"] for x in own] == [crc(want[x["start"] : x["start"] + x["length"]]) for x in own]


def test_planes_restore_every_id():
    found = np.array([0, 1, 255, 256, 65535, 65536, 2**32 - 1, 7, 9], np.uint32)
    for kind in ("byte", "bit"):
        planes = [x.tobytes() for x in token_planes.to_planes(found, kind)]
        assert token_planes.from_planes(planes, len(found), kind).tolist() == found.tolist()


def test_no_documents(spark, folder):
    none = documents(spark).where("false")
    assert token_planes.read_token_files(token_planes.write_token_files(none, f"{folder}/a", jobs.vocabulary("word_bpe_49k.json"))).collect() == []
    assert radix_dedup.exact_duplicates(none, f"{folder}/b").collect() == []
    assert radix_dedup.without_duplicates(none, f"{folder}/c").collect() == []
    assert packing.pack_documents(none, jobs.vocabulary("byte_bpe_50k.json")).collect() == []
    assert personal_data.find_personal_data(none).collect() == []
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert decontaminate.contamination(none, benchmark, f"{folder}/d").collect() == []


def plain_duplicates(rows):
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, i))
    return sorted(
        (str(x[3]), str(min(own)[3]), len(own), hashlib.sha256(key.encode()).hexdigest()) for key, own in groups.items() for x in own
    )


def test_exact_duplicates(spark, folder):
    rows = [(i, text) for i, text in ODD_TEXTS if i is not None]
    rows += [(100 + i, "x" * 63 + "abc"[i % 3] + "tail" * 500 + "12"[i % 2]) for i in range(12)]
    got = radix_dedup.exact_duplicates(documents(spark, rows), folder).collect()
    assert sorted((str(x["doc_id"]), str(x["keep_id"]), x["group_size"], x["text_sha256"]) for x in got) == plain_duplicates(rows)
    kept = [x["text_sha256"] for x in got if x["kept"]]
    assert len(kept) == len(set(kept)) == len({x["text_sha256"] for x in got})


def test_documents_without_duplicates(spark, folder):
    docs = documents(spark)
    got = radix_dedup.without_duplicates(docs, folder)
    assert got.columns == docs.columns
    squeezed = [re.sub(r"[\x20\x09-\x0D]", "", x["text"] or "") for x in got.collect()]
    assert sorted(squeezed) == sorted({re.sub(r"[\x20\x09-\x0D]", "", text or "") for _, text in ODD_TEXTS})


def plain_contamination(text, items, size=13):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        for k in range(max(len(theirs) - size + 1, min(len(theirs), 1))):
            window = theirs[k : k + size]
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)


@pytest.mark.parametrize("block_bytes", [8 << 20, 100])
def test_contamination(spark, folder, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    passage = "alpha beta gamma delta the quick brown fox jumps over the lazy dog and runs far away"
    items = [(2, passage), (10, passage.upper() + "!"), (3, "Four, five"), (4, None), (5, "..."), (6, "absent words only"), (7, "the the the")]
    texts = [*ODD_TEXTS[:-2], (20, "intro " * 300 + passage), (21, passage[11:] + " x " + passage), (22, "the the the the"), (23, passage[:60])]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(docs, benchmark, folder).collect()
    want = sorted((i, *plain_contamination(text if len(text or "") < 10_000 else text[:5000], items)[1:]) for i, text in texts)
    assert sorted((x["doc_id"], x["n_hit"], x["n_items"], x["items_sha256"], x["contaminated"]) for x in got) == want
    assert sorted(x["n_words"] for x in got) == sorted(len(words(text)) for _, text in texts)


def test_contamination_without_benchmark(spark, folder):
    got = decontaminate.contamination(documents(spark), spark.createDataFrame([], "item_id long, text string"), folder).collect()
    assert len(got) == len(ODD_TEXTS) and not any(x["contaminated"] or x["n_hit"] for x in got)


#: Invented personal data; none of it belongs to anyone.
PRIVATE = [
    "Write to jane.doe+x@mail.example.com, or @nobody or a@b or x@y.z@w.q.",
    "Hosts 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8 and 0001.2.3.4",
    "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; 4111-1111-1111-1111",
    "Call +44 (20) 7946.0958 or +1 or ++49 30 1234567- now",
    "IBAN GB82 WEST 1234 5698 7654 32 and DE89370400440532013000, not GB83 WEST 1234 5698 7654 32",
    "My phone is 555 123 4567. Among the many other things on a long list there is part 555 123 4567.",
    "BE68 5390 0754 7034 BIC GKCCBEBB, AT61 1904 3002 3457 3201 DE89 3704 0044 0532 0130 00 EUR, REF1 AB12 CDEF BE68539007547034 OK",
    "0" * 3000 + "1.2.3.4 and 1." + "0" * 4000 + ".2.3 and 1.2.3." + "9" * 4000,
]


def plain_base(text):
    found = [("email", x.start(), x.end()) for x in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ip = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    found += [("ip", x.start(), x.end()) for x in ip if all(int(y.lstrip("0")[:4] or 0) <= 255 for y in x[0].split("."))]
    for x in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        n = [int(y) for y in x[0] if y.isdigit()]
        total = sum(y if k % 2 == 0 else (2 * y - 9 if y > 4 else 2 * y) for k, y in enumerate(reversed(n)))
        if 16 <= len(n) <= 19 and total % 10 == 0:
            found.append(("card", x.start(), x.end()))
    found += [("phone", x.start(), x.end()) for x in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(y.isdigit() for y in x[0]) <= 15]
    return found


def test_personal_data(spark, small):
    stored = [(x["doc_id"], x["text"]) for x in read_table(spark, small, "documents").collect()]
    texts = [*enumerate(PRIVATE), *((1000 + i, text) for i, text in stored), (999, None)]
    got = by_id(personal_data.find_personal_data(documents(spark, texts)))
    for i, text in texts:
        base = plain_base(text or "")
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in base).encode()).hexdigest(), text
        assert [got[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(x[0] == k for x in base) for k in ("email", "ip", "card", "phone")]
        assert {f"{k}:{a}:{b}" for k, a, b in base} <= set(got[i]["spans"].split(",")) | ({""} if not base else set())
    assert got[4]["spans"] == "iban:5:32,iban:37:59"
    assert got[5]["spans"] == "phone:12:24"
    found = [PRIVATE[6][int(a) : int(b)] for _, a, b in (x.split(":") for x in got[6]["spans"].split(","))]
    assert found == ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "DE89 3704 0044 0532 0130 00", "BE68539007547034"]
