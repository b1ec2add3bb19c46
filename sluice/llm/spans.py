"""Texts with byte spans cut out."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def cut(data: bytes, spans) -> bytes:
    """``data`` without the given (start, end) ranges, which are sorted and don't overlap."""
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]])


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text without its byte spans; a character that a span cuts in two goes as a whole.

    ``spans`` is an array of structs (start, end), sorted, without overlaps. A null text
    stays null, and null spans cut nothing.
    """
    return pd.Series([
        None if text is None else text if of is None or not len(of) else
        cut(text.encode(), [(s["start"], s["end"]) for s in of]).decode(errors="ignore")
        for text, of in zip(texts, spans)], dtype=object)
