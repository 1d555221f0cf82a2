"""Secrets in texts. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from planalytics.llm import jobs, secret_scan
from planalytics.llm.storage import read_table

from .helpers import ODD_TEXTS, by_id, documents

PLAIN = [
    ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, lambda x: len(x[1]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", 0, lambda x: len(x[0]) >= 20),
    ("hex", r"[0-9a-f]+", 0, lambda x: len(x[0]) >= 24),
]


def plain(text):
    found = [(x.start(), k, kind, x.end()) for k, (kind, pattern, flags, good) in enumerate(PLAIN) for x in re.finditer(pattern, text or "", flags) if good(x)]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def literals(text):
    return [(text[x["start"] : x["end"]], x["name"]) for x in secret_scan.spans(text) if x["kind"] == "literal"]


def test_all_documents_hold_what_the_patterns_find(spark, small):
    texts = {x["doc_id"]: x["text"] for x in read_table(spark, small, "documents").collect()}
    got = by_id(jobs.secret_spans(spark, small))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        want, row = plain(text), got[i]
        assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind, *_ in PLAIN] == [sum(x.startswith(kind) for x in want) for kind, *_ in PLAIN]
        assert [x for x in row["spans"].split(",") if x and not x.startswith("literal")] == want


@pytest.mark.parametrize(
    "text, want",
    [
        ('db_pwd = "k3#Vz9!qLm2x"', [("k3#Vz9!qLm2x", "db_pwd")]),
        ('{"signing-key": "Zq81-mmPw-55xT"}', [("Zq81-mmPw-55xT", "signing-key")]),
        ('raw = "k3#Vz9!qLm2x"\nother = "k9#Vz9!qLm2x"\nconnect(passphrase=raw)', [("k3#Vz9!qLm2x", "passphrase")]),
        ('a = "k3#Vz9!q" + "Lm2x77#a"\nb = a\ncredentials = b', [("k3#Vz9!q", "credentials"), ("Lm2x77#a", "credentials")]),
        ('db_pwd = "${DB_PWD}"', []),
        ("host=db&db_pwd=k3Vz9qLm2x77==", [("k3Vz9qLm2x77==", "db_pwd")]),
        ('title = "k3#Vz9!qLm2x"', []),
        ('if pwd == "k3#Vz9!qLm2x":', []),
        ("The pwd: choose wisely", []),
    ],
)
def test_names_decide_about_literals(text, want):
    assert literals(text) == want


def test_odd_rows(spark):
    got = secret_scan.find_secrets(documents(spark)).collect()
    assert sorted(str(x["doc_id"]) for x in got) == sorted(str(i) for i, _ in ODD_TEXTS)
    assert not any(x["spans"] for x in got)
    assert secret_scan.find_secrets(documents(spark).where("false")).collect() == []


@pytest.mark.parametrize("part", ["password", "a=", "a:", "a=/&", 'a="', "a = b\n", "a+", '"a" ', "x: y: ", "secret = a + \n"])
def test_long_texts_take_linear_time(part):
    secret_scan.spans(part * 50_000)
