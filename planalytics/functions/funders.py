"""Funder code expressions: decoding multi-selects and classifying funders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import ANNUAL_FUNDER_NAMES, LEDGER_FUNDER_NAMES, LEDGER_OTHER_NAME, OTHER_FUNDER_CODE
from .numeric import col
from .text import WHITESPACE_RUN, trim_space


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def split_codes(c) -> Column:
    """A space-separated multi-select as an array of codes (empty items removed)."""
    parts = F.split(trim_space(col(c)), WHITESPACE_RUN)
    return F.filter(parts, lambda x: x != "")


def decode_multiselect(codes, other_text, mapping: dict = ANNUAL_FUNDER_NAMES) -> Column:
    """Names of the known codes in order, plus the trimmed free text when the
    'other funder' code is selected and the text is not blank."""
    arr = split_codes(codes)
    names = F.filter(F.transform(arr, lambda x: F.try_element_at(literal_map(mapping), x)), lambda x: x.isNotNull())
    text = trim_space(col(other_text))
    with_text = F.when(
        F.array_contains(arr, OTHER_FUNDER_CODE) & text.isNotNull() & (text != ""),
        F.concat(names, F.array(text)),
    ).otherwise(names)
    return F.coalesce(with_text, F.array().cast("array<string>"))


def ledger_funder_name(code) -> Column:
    """Display name of an external funder code in the funding ledger."""
    stripped = F.regexp_replace(col(code), "fonte_", "")
    return F.coalesce(F.try_element_at(literal_map(LEDGER_FUNDER_NAMES), stripped), F.lit(LEDGER_OTHER_NAME))
