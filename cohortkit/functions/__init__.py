"""Column functions. Each returns a ``Column`` and stays inside Spark's generated code."""

from cohortkit.functions.dates import from_epoch_days, parse_date, years_between
from cohortkit.functions.numeric import band, is_in, ratio, round_stat
from cohortkit.functions.text import (
    DEFAULT_NULL_TOKENS,
    clean_token,
    display_label,
    normalize_text,
    number_text,
    parse_quantity,
    recode,
    stringify,
    template,
)

__all__ = [
    "DEFAULT_NULL_TOKENS",
    "band",
    "clean_token",
    "display_label",
    "from_epoch_days",
    "is_in",
    "normalize_text",
    "number_text",
    "parse_date",
    "parse_quantity",
    "ratio",
    "recode",
    "round_stat",
    "stringify",
    "template",
    "years_between",
]
