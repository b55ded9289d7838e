"""Column expressions for raw text: missing-value tokens and text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmart.model import MISSING_TOKENS, WHITESPACE_CLASS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a raw field is null, empty or one of the missing-value tokens.

    Tokens are compared exactly: case and surrounding spaces matter.
    """
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | c.isin(MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The field's text, or null when it is missing."""
    c = _col(c)
    return F.when(~c.isin("", *MISSING_TOKENS), c)


def collapse_spaces(c: Column | str) -> Column:
    """Trim surrounding white space and replace inner runs by one space;
    empty text becomes null."""
    # Runs at both ends become one space first, which trim takes away.
    return F.nullif(F.trim(F.regexp_replace(_col(c), f"{WHITESPACE_CLASS}+", " ")), F.lit(""))


def title_case(c: Column | str) -> Column:
    """First character of every space-separated word upper-case, the rest lower-case."""
    return F.initcap(_col(c))


def normalize_text(c: Column | str, title: bool = False) -> Column:
    """Clean categorical text: trim, collapse spaces, empty to null and,
    for ``title`` columns, title-case every word.

    No Unicode normalisation is applied, so composed and decomposed accents
    stay different.
    """
    cleaned = collapse_spaces(c)
    return title_case(cleaned) if title else cleaned
