"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns that are computed once for each row.

    The optimiser may put a projected expression in place of its name. Within a
    lambda over an array that would compute it again for each element, so the
    columns pass through a generator, which it leaves alone.
    """
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))
