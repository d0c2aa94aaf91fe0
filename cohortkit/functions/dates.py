"""Date column functions: parsing and year-length intervals between dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_FIXED_YEAR = 365.25


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


ISO_DATE = "yyyy-MM-dd"


def parse_iso_date(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` parse: exactly ten characters with dashes in place, then a plain
    cast (much cheaper than a pattern-based parse). Impossible dates such as 29 February of
    a common year give null."""
    c = _col(c)
    shaped = (F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    return F.when(shaped, c.try_cast("date"))


def parse_date(c: Column | str, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse text as a date by the first format that fits; text that fits none gives null."""
    parsed = [parse_iso_date(c) if fmt == ISO_DATE else F.try_to_date(_col(c), fmt) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def from_epoch_days(c: Column | str) -> Column:
    """Date from a count of days since 1970-01-01."""
    return F.date_from_unix_date(_col(c).cast("int"))


def years_between(a: Column | str, b: Column | str, basis: str = "calendar") -> Column:
    """Years from date ``a`` to date ``b``.

    ``basis="calendar"`` counts whole anniversaries k (the largest k with A(k) <= b, where
    A(k) is ``a`` moved by 12k months and 29 February falls back to 28 February) plus the
    fraction ``days(A(k), b) / days(A(k), A(k + 1))`` of the current anniversary year.
    Reversed pairs give negative values. ``basis="fixed"`` is days / 365.25.
    Null when either date is null.
    """
    a, b = _col(a), _col(b)
    if basis == "fixed":
        return F.datediff(b, a).cast("double") / F.lit(DAYS_PER_FIXED_YEAR)
    if basis != "calendar":
        raise ValueError(f"unknown basis {basis!r}")
    k0 = F.year(b) - F.year(a)
    k = F.when(F.add_months(a, k0 * 12) > b, k0 - 1).otherwise(k0)
    start = F.add_months(a, k * 12)
    end = F.add_months(a, (k + 1) * 12)
    return k.cast("double") + F.datediff(b, start).cast("double") / F.datediff(end, start).cast("double")
