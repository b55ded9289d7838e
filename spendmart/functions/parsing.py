"""Column expressions that turn raw text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmart.functions.text import is_missing, null_if_missing
from spendmart.model import AMOUNT_LIMIT, INTEGER_PATTERN, NUMBER_PATTERN, TIMESTAMP_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text to a timestamp without time zone.

    Text of any other shape, and impossible dates or times, give null. The
    shape guard runs first because a bare cast also accepts partial texts
    such as ``2020``; casting to ``timestamp_ntz`` applies no session zone, so
    ``2021-03-14 02:30:00`` stays 02:30.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def _number(text: Column, dtype: str, shape: str) -> Column:
    # A cast alone also takes texts such as Infinity, 12.5d and 0x1p3.
    return F.when(text.rlike(shape), text.try_cast(dtype))


def is_malformed(c: Column | str, integer: bool = False) -> Column:
    """True for a text that is neither missing nor a number."""
    text = null_if_missing(c)
    parsed = _number(text, "bigint", INTEGER_PATTERN) if integer else _number(text, "double", NUMBER_PATTERN)
    return text.isNotNull() & parsed.isNull()


def _parse_or_fail(c: Column | str, dtype: str, shape: str) -> Column:
    # No missing token has the shape of a number, so only other texts are compared with them.
    text = _col(c)
    failure = F.raise_error(F.concat(F.lit(f"not a {dtype} number: "), text)).cast(dtype)
    return F.coalesce(_number(text, dtype, shape), F.when(~is_missing(text), failure))


def parse_integer(c: Column | str) -> Column:
    """Integer text to bigint; missing tokens give null and any other
    non-integer text fails the query, whatever the session's ANSI setting."""
    return _parse_or_fail(c, "bigint", INTEGER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Decimal or scientific number text to double; missing tokens give null
    and any other non-numeric text fails the query."""
    return _parse_or_fail(c, "double", NUMBER_PATTERN)


def to_cents(amount: Column | str) -> Column:
    """Round a double amount to cents as the gold fact stores it.

    The half is judged on the amount written with 15 significant digits and
    rounds away from zero, so 1.005 gives 1.01 and -0.125 gives -0.13.
    Amounts that round to 10^12 or more in absolute value do not fit ``decimal(14,2)``
    and give null here; the load's constraint check rejects them.
    """
    a = _col(amount)
    fifteen_digits = F.format_string("%.14e", a).cast("decimal(38,16)")
    cents = F.round(fifteen_digits, 2).try_cast("decimal(14,2)")
    # Most amounts are whole cents: these need no rounding, which takes much longer.
    whole = a.try_cast("decimal(14,2)")
    return F.when(whole.cast("double") == a, whole).when(F.abs(a) < F.lit(float(AMOUNT_LIMIT)), cents)
