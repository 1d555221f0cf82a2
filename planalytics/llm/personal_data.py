"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score.

Email addresses, IP addresses, payment cards (Luhn) and international phone numbers are
certain enough by their form. A bank account number (IBAN) must have its country's length and pass its
mod-97 check. A phone
number without a country code looks like many other numbers: it starts with a low score and
counts only if a word such as "phone" stands shortly before it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planalytics.llm.words import slices

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban")
AFTER_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGIT = re.compile("[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Length of bank account numbers by country, without spaces.
IBAN_LENGTHS = {
    country: n
    for n, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
LOCAL_PHONE = re.compile(r"(?<![0-9+./-])(?:\([0-9]{2,4}\)|[0-9]{2,4})[ -][0-9]{3,4}[ -][0-9]{3,4}(?![0-9]|[./-][0-9])")
#: Words that speak for a phone number, looked for in so many characters before it.
PHONE_WORDS = re.compile(r"(?i)\b(?:phone|telephone|tel|mobile|cell|call|fax|whatsapp|telefon|teléfono|téléphone|handy|móvil|portable)\b")
CONTEXT_CHARS = 40
LOCAL_PHONE_SCORE, CONTEXT_SCORE, LEAST_SCORE = 0.3, 0.4, 0.6


def digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def luhn(number: str) -> bool:
    doubled = [sum(divmod(2 * int(x), 10)) for x in number[-2::-2]]
    return (sum(doubled) + sum(map(int, number[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(x, 36)) for x in account[4:] + account[:4])) % 97 == 1


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of valid bank accounts.

    Upper-case words after an account look like more of it, so it may end after any group: where
    its country's length is reached or, for a country not listed, at the last end that passes.
    """
    at = 0
    while found := IBAN.search(text, at):
        start, at = found.start(), found.start() + 4
        ends = [found.end(), *(k for k in range(found.end() - 1, at, -1) if text[k] == " ")]
        for end in ends:
            length = end - start - text.count(" ", start, end)
            if length == IBAN_LENGTHS.get(text[start : start + 2], length) and mod97(text[start:end]):
                yield start, end
                at = end
                break


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses: from each @, back over the local part and on over the domain."""
    reached, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > reached and text[start - 1] in LOCAL_PART:
            start -= 1
        found = AFTER_AT.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            reached = found.end()
        at = text.find("@", found.end() if found else at + 1)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that their form and checksum settle, by kind and place."""
    found = [("email", *x) for x in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [("ip", *x.span()) for x in IP.finditer(text) if all(len(y) <= 3 and int(y or 0) <= 255 for y in (z.lstrip("0") for z in x[0].split(".")))]
        found += [("card", *x.span()) for x in CARD.finditer(text) if 16 <= len(y := digits(x[0])) <= 19 and luhn(y)]
        found += [("phone", *x.span()) for x in PHONE.finditer(text) if 8 <= len(digits(x[0])) <= 15] if "+" in text else []
    return found


def more_spans(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Bank accounts, and phone numbers without a country code that words nearby speak for, outside ``base``."""
    if not DIGIT.search(text):
        return []
    found = [("iban", *x) for x in accounts(text)]
    for x in LOCAL_PHONE.finditer(text):
        score = LOCAL_PHONE_SCORE + CONTEXT_SCORE * bool(PHONE_WORDS.search(text[max(0, x.start() - CONTEXT_CHARS) : x.start()]))
        if score >= LEAST_SCORE:
            found.append(("phone", *x.span()))
    return [x for x in found if not any(x[1] < b and a < x[2] for _, a, b in base)]


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=lambda x: (KINDS.index(x[0]), *x[1:])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: counts of the spans that form and checksum settle, their SHA-256, and all spans as text.

    A span is kind:start:end in code points, end exclusive, by kind (KINDS) and then start. A null
    text is empty. Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=16 << 20):
            counts, digests, spans = [], [], []
            for text in batch.column("text").to_pylist():
                base = base_spans(text or "")
                counts.append([sum(x[0] == kind for x in base) for kind in KINDS[:4]])
                digests.append(hashlib.sha256(listed(base).encode()).hexdigest())
                spans.append(listed(base + more_spans(text or "", base)))
            numbers = [pa.array(x, pa.int64()) for x in zip(*counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *numbers, pa.array(digests), pa.array(spans)], NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, ", ".join(f"{x} {'string' if x in NAMES[5:] else 'long'}" for x in NAMES))


NAMES = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
