"""Records of delivered CSV files whose whole texts are values of a column.

Spark's CSV reader takes fields by position and one header for all files. Deliveries
name their columns in any order, and a field may hold line breaks, so the texts are
split here, with built-in functions only: line breaks and commas within quotes are
written another way first, and what is left of them separates records and fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.model import RAW_FIELDS

#: Begins the stand-ins for characters within quotes, and one for itself.
MARK = "\x02"
STAND_INS = {"\n": MARK + "n", ",": MARK + "c"}


def _replaced(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _masked(content: Column) -> Column:
    """The text with stand-ins for line breaks and commas within quotes."""

    def masked(part: Column, place: Column) -> Column:
        plain = _replaced(part, MARK, MARK + "m")
        hidden = plain
        for character, stand_in in STAND_INS.items():
            hidden = _replaced(hidden, character, stand_in)
        return F.when(place % 2 == 1, hidden).otherwise(plain)

    return F.array_join(F.transform(F.split(content, '"', -1), masked), '"')


def _unmasked(text: Column) -> Column:
    for character, stand_in in STAND_INS.items():
        text = _replaced(text, stand_in, character)
    return _replaced(text, MARK + "m", MARK)


def _records(content: Column) -> Column:
    """The masked records of a text. Lines end in LF or CR LF; empty ones are skipped."""
    lines = F.transform(F.split(_masked(content), "\n", -1), lambda line: F.regexp_replace(line, r"\r\z", ""))
    return F.filter(lines, lambda line: line != "")


def _fields(record: Column) -> Column:
    """A masked record's fields. An empty field is null, one with just quotes empty text."""

    def value(field: Column) -> Column:
        text = _unmasked(field)
        quoted = text.startswith('"') & text.endswith('"') & (F.length(text) > 1)
        inner = _replaced(F.substring(text, F.lit(2), F.length(text) - 2), '""', '"')
        return F.when(quoted, inner).when(text != "", text)

    return F.transform(F.split(record, ",", -1), value)


def with_records(files: DataFrame) -> DataFrame:
    """``files`` with their masked ``records`` and, by the first of them, the ``places``
    of the delivered columns in the file, from 1; null if that isn't the header."""
    split = files.withColumn("records", _records(F.col("content"))).drop("content")
    header = _fields(F.get("records", F.lit(0)))
    named = split.withColumn("header", header)
    whole = F.array_sort("header") == F.array(*map(F.lit, sorted(RAW_FIELDS)))
    places = F.array(*[F.array_position("header", F.lit(name)) for name in RAW_FIELDS])
    return named.withColumn("places", F.when(whole, places)).drop("header")


def delivered_records(files: DataFrame) -> DataFrame:
    """Every record of ``files`` (source_file, landed_at, content) but the headers: the
    eleven delivered fields by name, null where the record ends before, the number
    of its ``fields``, its raw text as ``record``, whether the file ``has_header``, and
    ``open_quote`` for a record whose last quote isn't closed before the file ends."""
    # The header leaves the list before it is spread: a filter afterwards could run after checks that it fails.
    data = F.when(F.col("places").isNull(), F.col("records")).otherwise(F.slice("records", F.lit(2), F.size("records")))
    lines = with_records(files).select("source_file", "landed_at", "places", F.explode(data).alias("masked"))
    lines = lines.withColumn("values", _fields(F.col("masked")))
    named = [F.get("values", (F.get("places", F.lit(i)) - 1).cast("int")).alias(name) for i, name in enumerate(RAW_FIELDS)]
    return lines.select(
        *named,
        "source_file",
        "landed_at",
        _unmasked(F.col("masked")).alias("record"),
        F.size("values").alias("fields"),
        F.col("places").isNotNull().alias("has_header"),
        (F.regexp_count("masked", F.lit('"')) % 2 == 1).alias("open_quote"),
    )
