"""Column expressions for the raw text rules of the feed.

The feed's producers split lines the way a JVM ``String.split(sep)`` does:
every separator splits, quotes mean nothing, and trailing empty fields are
dropped. An empty string is one empty field; a string made only of separators
has no field at all. Spark's ``split`` keeps trailing empties, so they are
stripped first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(col: Column | str, sep: str) -> Column:
    """Split ``col`` at every ``sep`` and drop trailing empty fields.

    ``''`` gives ``['']``; ``',,,'`` gives ``[]``; ``'a,,b,,'`` gives
    ``['a', '', 'b']``. A null input gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = re.escape(sep)
    if len(sep) == 1:
        stripped = F.rtrim(c, F.lit(sep))
    else:
        stripped = F.regexp_replace(c, pattern + r"+\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def strict_int(col: Column | str) -> Column:
    """An optional sign followed by ASCII digits, fitting a 32-bit int; else null.

    Casting alone would accept padded text such as ``' 5'``, so the shape is
    checked with a regex first.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def field(arr: Column, index: int) -> Column:
    """0-based element, null when the array is shorter."""
    return F.get(arr, index)
