"""Secrets in texts: assignments are read as name-literal pairs, and literals are scored by the names they reach.

Three patterns are certain enough by their form: an assignment to a telling name, an access
key id, and a long run of hexadecimal digits. Further secrets are found by lexing assignments of
source code and configuration (``name = "..."``, ``"name": "..."``, ``NAME=...``, ``name => '...'``).
Constants are propagated: where a name is assigned from other names, what their literals hold
flows into it, so a literal counts by the most sensitive name that it reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planalytics.llm.words import slices

#: Kinds in the order in which spans with the same start are listed; the last one comes from names and literals.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: A name, quoted or not, up to the value assigned to it; a type may stand between. Comparisons don't match.
NAME = re.compile(r"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)["']?[ \t]*+(?::[ \t]*+[A-Za-z_][\w.<>\[\]]*+[ \t]*+(?==))?(?:=>|:=|[=:](?![=:]))[ \t]*+""")
QUOTED = re.compile(r""""((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`""")
#: An unquoted value ends before a further assignment; equals signs may pad its end.
BARE = re.compile(r"""(?:[^\s"'`,;<>(){}\[\]=:]|=(?=[=\s]|\Z))++(?!\()""")
#: What joins parts of one value: a plus sign, or nothing between quoted parts.
GLUE = re.compile(r"""[ \t]*+\+\s*+|[ \t]++(?=["'])""")

#: How far a word of a name tells that a secret is held.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9, "apikey": 0.9, "token": 0.8, "bearer": 0.8}
#: Words that tell it of a key after them.
KEY_WORDS = frozenset(["api", "access", "private", "signing", "encryption", "master", "auth", "service", "account"])
#: Last words of names that describe a secret rather than hold it.
ABOUT = frozenset(["id", "name", "url", "uri", "path", "file", "field", "label", "length", "count", "type", "hint", "policy", "expiry", "ttl", "prompt", "header"])
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
PLACEHOLDER = re.compile(r"(?i)\$\{|\{\{|%\(|<[^>]*>|^\$|x{4}|\*{3}|\.{3}|change.?me|your.|example|placeholder|^(?:none|null|true|false|string|undefined|redacted|required|optional)$")
#: Bits in a literal's letters from which it counts in full, and the least score of a secret.
FULL_BITS, LEAST_SCORE = 30.0, 0.5

SPANS = "doc_id long, spans array<struct<kind: string, start: int, end: int, name: string, score: double>>"


@lru_cache(maxsize=1 << 16)
def sensitivity(name: str) -> float:
    """How far a name tells that its value is a secret, from 0 to 1."""
    words = [x.lower() for x in NAME_WORD.findall(name)]
    found = max([0.0, *(SENSITIVE.get(x.removesuffix("s"), SENSITIVE.get(x, 0.0)) for x in words)])
    if any(b == "key" and a in KEY_WORDS for a, b in zip(words, words[1:])):
        found = max(found, 0.9)
    return found * (0.3 if words and words[-1] in ABOUT else 1.0)


def strength(literal: str, quoted: bool) -> float:
    """How far a literal looks like a secret, from 0 to 1: by the information in its letters.

    Placeholders don't. Without quotes it must hold a digit, or it is a plain word or another name.
    """
    if len(literal) < 6 or PLACEHOLDER.search(literal) or not quoted and not any(map(str.isdigit, literal)):
        return 0.0
    bits = sum(n * math.log2(len(literal) / n) for n in Counter(literal).values())
    return min(1.0, bits / FULL_BITS) * (0.5 if " " in literal else 1.0)


def pairs(text: str) -> Iterator[tuple[str, list[tuple[int, int, bool]], list[str]]]:
    """Assigned names with the literals (start, end, quoted) and the bare words of their values, in order."""
    at = 0
    while found := NAME.search(text, at):
        at, literals, words = found.end(), [], []
        while True:
            if part := QUOTED.match(text, at):
                literals.append((*part.span(part.lastindex), True))
            elif part := BARE.match(text, at):
                words.append(part[0])
                literals.append((*part.span(), False))
            else:
                break
            after = part.end()
            glue = GLUE.match(text, after)
            if not glue:
                at = after if literals[-1][2] else at  # a bare word may itself be a name that is assigned
                break
            at = glue.end()
        yield found[1], literals, words


def scored_literals(text: str) -> list[tuple[int, int, str, float]]:
    """Literals that are likely secrets: start, end, the most sensitive name they reach, and the score.

    A value refers to the last assignment of a name before it. References lead back only, so
    one pass from the last assignment to the first carries every name's weight to its literals.
    """
    last: dict[str, int] = {}
    values, refers = [], []
    for name, literals, words in pairs(text):
        known = {x: last[x] for x in words if x in last}
        refers.append(list(known.values()))
        values.append((name, [x for x in literals if x[2] or text[x[0] : x[1]] not in known]))
        last[name] = len(values) - 1
    weights = [(sensitivity(name), name) for name, _ in values]
    found = []
    for k in range(len(values) - 1, -1, -1):
        weight, name = weights[k]
        if not weight:
            continue
        for earlier in refers[k]:
            weights[earlier] = max(weights[earlier], weights[k], key=lambda x: x[0])
        for start, end, quoted in values[k][1]:
            score = weight * strength(text[start:end], quoted)
            if score >= LEAST_SCORE:
                found.append((start, end, name, score))
    return sorted(found)


def spans(text: str) -> list[dict]:
    """All secrets of a text by start and kind; literals within the other kinds' spans aren't repeated."""
    found = []
    if "=" in text or ":" in text:
        found = [("assign", *x.span(), None, 1.0) for x in ASSIGN.finditer(text) if x.end() - x.start(1) >= 6]
    found += [("access", *x.span(), None, 1.0) for x in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *x.span(), None, 1.0) for x in HEX.finditer(text)]
    if "=" in text or ":" in text:
        taken, k = sorted(x[1:3] for x in found), 0
        reached = 0
        for start, end, name, score in scored_literals(text):
            while k < len(taken) and taken[k][0] < end:
                reached, k = max(reached, taken[k][1]), k + 1
            if reached <= start:
                found.append(("literal", start, end, name, score))
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return [dict(zip(("kind", "start", "end", "name", "score"), x)) for x in found]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the secrets in its whole text, as spans in code points, end exclusive.

    Every row gives one row, repeated ones too; a null or empty text has no spans. ``name``
    is the assigned name that a literal reaches, null for the kinds found by their form.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()), ("score", pa.float64())]))
        for batch in slices(batches, most_bytes=16 << 20):
            found = [spans(x.as_py() or "") for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, SPANS)


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
