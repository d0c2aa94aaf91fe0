"""Generic row and column cleaning operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def select_columns(
    df: DataFrame,
    names: Sequence[str] = (),
    ranges: Sequence[tuple[str, str]] = (),
    types: Sequence[type] = (),
    contains: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Select columns by name, by inclusive range ``(first, last)`` of the schema order, by
    data type class or by substring, minus ``exclude``; schema order is kept."""
    order = df.columns
    chosen: set[str] = set(names)
    for first, last in ranges:
        i, j = order.index(first), order.index(last)
        chosen.update(order[min(i, j): max(i, j) + 1])
    for f in df.schema.fields:
        if types and isinstance(f.dataType, tuple(types)):
            chosen.add(f.name)
        if any(s in f.name for s in contains):
            chosen.add(f.name)
    return df.select(*[c for c in order if c in chosen and c not in exclude])


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    return df.toDF(*names)


def relocate(df: DataFrame, col: str, before: str | None = None, after: str | None = None) -> DataFrame:
    """Move one column before or after another (to the front when neither is given)."""
    rest = [c for c in df.columns if c != col]
    if before is not None:
        i = rest.index(before)
    elif after is not None:
        i = rest.index(after) + 1
    else:
        i = 0
    return df.select(*rest[:i], col, *rest[i:])


def drop_empty_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which every listed column is null."""
    return df.dropna(how="all", subset=list(cols))


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which any listed column is null."""
    return df.dropna(how="any", subset=list(cols))


def any_below(cols: Sequence[str], lower: float = 0, inclusive: bool = False) -> Column:
    """True when some listed column is below ``lower`` (or equal, with ``inclusive``); never null."""
    tests = [F.coalesce((F.col(c) <= lower) if inclusive else (F.col(c) < lower), F.lit(False)) for c in cols]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def invalid_rows(df: DataFrame, cols: Sequence[str] | None = None, lower: float = 0) -> DataFrame:
    """Audit table: rows with a number below ``lower`` in any listed (default: numeric) column."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    return df.where(any_below(cols, lower))


def mask_invalid(df: DataFrame, cols: Sequence[str], lower: float = 0, inclusive: bool = False) -> DataFrame:
    """Set cells below ``lower`` (or at it, with ``inclusive``) to null."""
    keep = (lambda c: F.col(c) > lower) if inclusive else (lambda c: F.col(c) >= lower)
    return df.withColumns({c: F.when(keep(c), F.col(c)) for c in cols})


def across(df: DataFrame, cols: Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one column function to every listed column."""
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def sort_subjects(df: DataFrame, key: str) -> DataFrame:
    """Order rows by key ascending with nulls last (a range-partitioned sort, for sinks)."""
    return df.orderBy(F.col(key).asc_nulls_last())
