"""Text expressions: normalisation, shortening, composed labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col

# Any run of white space, Unicode spaces included.
WHITESPACE_RUN = r"(?U)\s+"


def squish(c) -> Column:
    """Collapse white-space runs to one space and trim both ends."""
    collapsed = F.regexp_replace(col(c), WHITESPACE_RUN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def trim_space(c) -> Column:
    """Trim white space (Unicode included) at both ends."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def match_key(c) -> Column:
    """Key that merges spelling variants: squished and lower-cased (accents kept)."""
    return F.lower(squish(c))


def shorten(c, max_len: int = 100, marker: str = "...") -> Column:
    """Cut text longer than ``max_len`` to ``max_len`` characters ending in ``marker``."""
    c = col(c)
    keep = max_len - len(marker)
    return F.when(F.length(c) > max_len, F.concat(F.substring(c, 1, keep), F.lit(marker))).otherwise(c)


def na_text(c) -> Column:
    """The text, or 'NA' when null, as printed labels show missing parts."""
    return F.coalesce(col(c).cast("string"), F.lit("NA"))


def join_nonblank(cols, sep: str = ", ") -> Column:
    """Join values that are neither null nor blank; null if none is left."""
    arr = F.filter(F.array(*[col(c).cast("string") for c in cols]), lambda x: x.isNotNull() & (F.trim(x) != ""))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def is_four_digit_year(c) -> Column:
    """True when the trimmed text is exactly four digits."""
    return trim_space(c).rlike(r"^[0-9]{4}$")


def count_list_items(c) -> Column:
    """Items of a comma-separated list counted as commas plus one; null stays null."""
    return F.regexp_count(col(c), F.lit(",")) + 1
