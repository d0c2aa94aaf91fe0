"""Text column functions: cleaning raw cells, recoding labels, formatting output."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a spreadsheet export uses for a missing value (after trimming).
DEFAULT_NULL_TOKENS = ("", "NA")
# Characters trimmed from both ends of a raw cell: the space and the no-break space that
# spreadsheet tools write as padding. A short set keeps the trim cheap.
SPACES = " \u00a0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_token(c: Column | str, null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> Column:
    """Trim spaces from both ends of a raw text cell and turn missing-value tokens into null."""
    trimmed = trim_space(c)
    return F.when(~trimmed.isin(list(null_tokens)), trimmed)


def trim_space(c: Column | str) -> Column:
    """Remove spaces and no-break spaces from both ends."""
    return F.btrim(_col(c), F.lit(SPACES))


def normalize_text(c: Column | str, space: str | None = None, remove: Sequence[str] = ()) -> Column:
    """Lower-case text; optionally replace spaces by ``space`` and drop characters in ``remove``."""
    out = F.lower(_col(c))
    if space is not None:
        out = F.replace(out, F.lit(" "), F.lit(space))
    for ch in remove:
        out = F.replace(out, F.lit(ch), F.lit(""))
    return out


def recode(c: Column | str, rules: Sequence[tuple[str, str]], mode: str = "first") -> Column:
    """Apply ordered substring replacement rules to a text column.

    ``mode="first"`` replaces only the first occurrence of each pattern, ``"all"`` every
    occurrence, and ``"exact"`` replaces whole values only. Rules run in the given order,
    each on the result of the previous one, so later rules see earlier replacements.
    """
    out = _col(c)
    for old, new in rules:
        if mode == "all":
            out = F.replace(out, F.lit(old), F.lit(new))
        elif mode == "first":
            pattern = "(?s)^(.*?)" + re.escape(old)
            out = F.regexp_replace(out, pattern, "$1" + new.replace("\\", "\\\\").replace("$", "\\$"))
        elif mode == "exact":
            out = F.when(out == F.lit(old), F.lit(new)).otherwise(out)
        else:
            raise ValueError(f"unknown recode mode {mode!r}")
    return out


def parse_quantity(c: Column | str, unit: str, to: str = "double") -> Column:
    """Remove every occurrence of ``unit`` (case-sensitive) and parse the rest as a number.

    ``'5.4 years'`` with unit ``' years'`` gives 5.4; ``'1 year'`` does not parse and gives null.
    """
    return F.replace(_col(c), F.lit(unit), F.lit("")).try_cast(to)


def display_label(c: Column | str) -> Column:
    """Presentation label: text form, underscores as spaces, each word capitalised."""
    return F.initcap(F.replace(_col(c).cast("string"), F.lit("_"), F.lit(" ")))


def number_text(c: Column | str) -> Column:
    """Shortest text of a number, never with an exponent: ``6.0`` prints as ``6``, 5e-4 as ``0.0005``.

    Up to 18 decimals and 20 digits before them are printed plainly."""
    text = _col(c).cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(F.regexp_replace(text, r"\.0$", ""))


def stringify(c: Column | str, null_token: str | None = None) -> Column:
    """Text form of a value with a marker for nulls; whole doubles lose their trailing ``.0``."""
    text = number_text(c)
    return text if null_token is None else F.coalesce(text, F.lit(null_token))


def template(fmt: str, *cols: Column | str) -> Column:
    """String interpolation with ``printf``-style placeholders, for example ``'%s (%s)'``."""
    return F.format_string(fmt, *[_col(c) for c in cols])
