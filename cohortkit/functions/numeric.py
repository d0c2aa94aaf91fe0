"""Numeric and predicate column functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """IEEE-style division: x/0 is signed infinity, 0/0 and nulls are null."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num / den)
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
    )


def band(c: Column | str, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a number by the half-open interval it falls in; null stays null.

    ``band(x, [0.15], ["low", "high"])`` gives ``low`` below 0.15 and ``high`` from 0.15 up.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("labels must have one more entry than cuts")
    c = _col(c)
    out = None
    for cut, label in zip(cuts, labels):
        out = (F.when(c < cut, F.lit(label)) if out is None else out.when(c < cut, F.lit(label)))
    return out.when(c.isNotNull() & ~F.isnan(c), F.lit(labels[-1])) if out is not None else F.when(c.isNotNull(), F.lit(labels[-1]))


def round_stat(c: Column | str, digits: int = 2) -> Column:
    """Round half to even on the binary value, for presentation."""
    return F.bround(_col(c).cast("double"), digits)


def is_in(c: Column | str, values: Sequence) -> Column:
    """Two-valued membership test in which null can be a member: never returns null."""
    c = _col(c)
    known = [v for v in values if v is not None]
    has_null = len(known) != len(values)
    test = c.isin(known) if known else F.lit(False)
    return F.coalesce(test, F.lit(has_null)) if has_null else F.coalesce(test, F.lit(False))
