"""Job × skill count matrix to per-mille feature vectors.

Cells arrive as text. Every character that is not an ASCII digit is removed
(so ``' 12'`` is 12, ``'-3'`` is 3 and ``'1.5'`` is 15); a cell with no digit
left, or too many digits for 64 bits, is unreadable and rejects its whole job.
All work is per row with higher-order array functions: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_TOTAL = 100
PER_MILLE = 1000.0


def _digits(matrix: DataFrame) -> DataFrame:
    values = F.transform("counts", lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), "[^0-9]", "").try_cast("bigint"))
    # the optimiser would parse all cells again for each later use of a plain column; a generator's output is computed once
    return matrix.select("*", F.inline(F.array(F.struct(values.alias("_values")))))


def clean_counts(matrix: DataFrame) -> DataFrame:
    """Readable jobs: ``job_id, job_name, counts array<bigint>, total``."""
    d = _digits(matrix)
    readable = F.forall("_values", lambda v: v.isNotNull())
    total = F.aggregate("_values", F.lit(0).cast("bigint"), lambda s, v: s + v)
    return d.where(readable).select("job_id", "job_name", F.col("_values").alias("counts"), total.alias("total"))


def count_rejects(matrix: DataFrame) -> DataFrame:
    """Rejected jobs: ``job_id, job_name, pos, cell, unreadable``.

    ``pos`` and ``cell`` are the 0-based position and the stored text of the
    first unreadable cell, ``unreadable`` how many there are.
    """
    d = _digits(matrix)
    bad = F.transform("_values", lambda v: v.isNull())
    rejected = d.where(~F.forall("_values", lambda v: v.isNotNull())).withColumn("pos", (F.array_position(bad, True) - 1).cast("int"))
    return rejected.select("job_id", "job_name", "pos", F.get("counts", F.col("pos")).alias("cell"), F.size(F.filter(bad, lambda b: b)).alias("unreadable"))


def filter_by_total(cleaned: DataFrame, threshold: int = DEFAULT_MIN_TOTAL) -> DataFrame:
    """Jobs whose counts sum to strictly more than ``threshold``."""
    return cleaned.where(F.col("total") > threshold)


def scale_per_mille(cleaned: DataFrame) -> DataFrame:
    """``features[i] = counts[i] / total * 1000`` as doubles; zero totals are dropped."""
    nonzero = cleaned.where(F.col("total") > 0)
    # the total enters as an array argument, not as an outer reference inside
    # the lambda, so it is computed once per row even when the optimizer
    # inlines its (array-wide) expression here
    # and the optimizer may compute the vector before it has dropped zero totals
    totals = F.array_repeat(F.nullif(F.col("total").cast("double"), F.lit(0.0)), F.size("counts"))
    feats = F.zip_with("counts", totals, lambda c, t: c.cast("double") / t * F.lit(PER_MILLE))
    return nonzero.select("job_id", "job_name", feats.alias("features"))
