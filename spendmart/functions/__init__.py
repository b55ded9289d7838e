"""Column expressions (JVM-side, codegen-friendly) used by the operators."""

from spendmart.functions.bands import age_group, band_positions
from spendmart.functions.parsing import (
    parse_integer,
    parse_number,
    parse_timestamp,
    to_cents,
)
from spendmart.functions.text import collapse_spaces, is_missing, normalize_text, null_if_missing

__all__ = [
    "age_group",
    "band_positions",
    "collapse_spaces",
    "is_missing",
    "normalize_text",
    "null_if_missing",
    "parse_integer",
    "parse_number",
    "parse_timestamp",
    "to_cents",
]
