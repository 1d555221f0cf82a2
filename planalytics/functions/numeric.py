"""Money and target expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def col(name) -> Column:
    return F.col(name) if isinstance(name, str) else name


def clean(c) -> Column:
    """The double value with NaN turned into null."""
    c = col(c)
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def to_amount(text) -> Column:
    """Text to double when it is a plain decimal number; other text is null."""
    t = col(text).cast("string")
    return F.when(t.rlike(_PLAIN_DECIMAL), F.trim(t).cast("double"))


def strict_sum(cols) -> Column:
    """Row sum that is null when any part is null or NaN."""
    total = None
    for c in cols:
        part = clean(c)
        total = part if total is None else total + part
    return total


def skipping_sum(cols) -> Column:
    """Row sum that skips null and NaN parts; 0 when all are missing."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(clean(c), F.lit(0.0))
    return total


def sum_skipping(c) -> Column:
    """Aggregate sum skipping null and NaN; 0 when nothing is left."""
    return F.coalesce(F.sum(clean(c)), F.lit(0.0))


def format_number_text(c, missing: str = "NA") -> Column:
    """A number as text: whole values without '.0', never with an exponent, null as ``missing``.

    Used for targets printed inside labels such as ``Tete (5)`` or ``Nivel Central (12.5)``.
    """
    v = clean(c)
    exact = v.try_cast("decimal(38,17)").cast("string")
    text = F.when(v == F.floor(v), v.try_cast("decimal(38,0)").cast("string")).otherwise(F.regexp_replace(exact, r"\.?0+$", ""))
    text = F.coalesce(text, v.cast("string"))
    return F.coalesce(text, F.lit(missing)) if missing is not None else text


def format_amount(c, decimals: int = 2, thousands: str = ",", decimal: str = ".", scale: float = 1.0, suffix: str = "") -> Column:
    """Money as display text, rounded half-even first so no '-0' appears.

    ``1,234.56`` in the annual plan; dashboard tables use no decimals and '.'
    for thousands (``1.235``), optionally in thousands with a `` MT`` suffix.
    """
    v = clean(c) / F.lit(scale)
    text = F.format_number(F.bround(v, decimals) + F.lit(0.0), decimals)
    if (thousands, decimal) != (",", "."):
        text = F.translate(text, ",.", thousands + decimal)
    text = F.regexp_replace(text, r"^-(0([.,]0*)?)$", "$1")
    return F.when(v.isNotNull(), F.concat(text, F.lit(suffix)))


def flag_nonzero(amount, label: str) -> Column:
    """The label when the amount is neither zero nor null (negatives count)."""
    return F.when(clean(amount) != 0, F.lit(label))
