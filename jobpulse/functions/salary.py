"""Salary text to midpoint and pay band.

A readable salary is ``min-max`` where each end is ASCII digits with an
optional leading ``+``, followed by nothing, exactly one ``?`` or any run of
hyphens. Both ends must fit a 32-bit int. The midpoint is the floor of the
mean, computed in 64 bits so it cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALARY_PATTERN = r"^(\+?[0-9]+)-(\+?[0-9]+)(?:\?|-+)?\z"

# Lower bounds of pay bands 2..8; a midpoint equal to a bound belongs to the upper band.
BAND_CUTS = (3000, 5000, 8000, 10000, 15000, 20000, 30000)

# Chart labels of bands 1..8.
BAND_LABELS = ("0-3k", "3k-5k", "5k-8k", "8k-10k", "10k-15k", "15k-20k", "20k-30k", "30k以上")


def salary_bounds(col: Column | str) -> tuple[Column, Column]:
    """(min, max) as bigint, both null unless the whole text is readable."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(SALARY_PATTERN)
    lo = F.regexp_extract(c, SALARY_PATTERN, 1).try_cast("int")
    hi = F.regexp_extract(c, SALARY_PATTERN, 2).try_cast("int")
    readable = ok & lo.isNotNull() & hi.isNotNull()
    return (F.when(readable, lo.cast("bigint")), F.when(readable, hi.cast("bigint")))


def salary_midpoint(lo: Column, hi: Column) -> Column:
    """floor((lo + hi) / 2) for non-negative 32-bit ends, in 64 bits."""
    return F.floor((lo + hi) / F.lit(2)).cast("bigint")


def salary_band(mid: Column) -> Column:
    """Band 1..8 of a midpoint; null stays null."""
    expr = F.when(mid.isNull(), F.lit(None).cast("int"))
    for band, cut in enumerate(BAND_CUTS, start=1):
        expr = expr.when(mid < cut, F.lit(band))
    return expr.otherwise(F.lit(len(BAND_CUTS) + 1))
