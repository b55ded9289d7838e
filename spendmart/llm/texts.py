"""Python functions of a single text as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F


def per_text(function: Callable, returns: str) -> Callable[..., Column]:
    """A column function that applies ``function`` to each text (null is None)."""

    @F.pandas_udf(returns)
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([function(t) for t in texts], dtype=object)

    return column


def per_text_fields(function: Callable, fields: str) -> Callable[..., Column]:
    """The same for a function that returns a tuple of simple ``fields``: ``name type, ...``."""
    names = [field.split()[0] for field in fields.split(",")]

    @F.pandas_udf(fields)
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([function(t) for t in texts], columns=names)

    return column


def words_of(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text between ASCII white space; null has none."""
    return (text or "").encode().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
