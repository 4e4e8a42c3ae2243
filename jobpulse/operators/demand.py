"""Demand counters over parsed postings.

All counters are hash aggregations with map-side partial aggregation, so a hot
key (one city holding a tenth of all lines, one title holding 5%) is combined
inside each task before the shuffle and never lands whole on one reducer.

Two counter shapes exist:

* simple: ``type, count``;
* salary: ``type, count, salary1_count .. salary8_count`` where ``count`` sums
  headcount while each band column counts postings (or class pieces) in that
  band. A posting with no readable salary adds to ``count`` only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.salary import BAND_LABELS
from jobpulse.functions.text import split_fields
from jobpulse.session import bounded_broadcast, cut_lineage

N_BANDS = len(BAND_LABELS)
BAND_COLUMNS = [f"salary{i}_count" for i in range(1, N_BANDS + 1)]
SALARY_COUNTER_COLUMNS = ["type", "count", *BAND_COLUMNS]

# The four dashboard counters; the last two also count postings per salary band.
METRICS = ("education_count", "job_count", "job_class_count", "city_count")
SALARY_METRICS = ("job_class_count", "city_count")

# Title that the feed uses for "no title"; it is excluded from title demand.
BLANK_TITLE = " "

# A region table is a dimension of provinces; above this many rows it is joined by shuffle.
MAX_BROADCAST_REGIONS = 100_000


def band_measures(band: Column, amount: Column) -> list[Column]:
    """``count`` = sum of amount, ``salaryN_count`` = rows in band N."""
    measures = [F.sum(amount).cast("bigint").alias("count")]
    measures += [F.count_if(band == i).alias(name) for i, name in enumerate(BAND_COLUMNS, start=1)]
    return measures


def education_counts(postings: DataFrame) -> DataFrame:
    """Postings per education level (already folded)."""
    return postings.groupBy(F.col("education").alias("type")).agg(F.count(F.lit(1)).alias("count"))


def job_demand(postings: DataFrame) -> DataFrame:
    """Summed headcount per title, the blank title excluded."""
    return (
        postings.where(F.col("job_title") != BLANK_TITLE)
        .groupBy(F.col("job_title").alias("type"))
        .agg(F.sum("headcount").cast("bigint").alias("count"))
    )


def class_pieces(col: Column | str) -> Column:
    """Job classes split at ``/``, trailing empty pieces dropped, not trimmed."""
    return split_fields(col, "/")


def job_class_salary_profile(banded: DataFrame) -> DataFrame:
    """Per class piece: headcount sum and pieces per salary band.

    Input needs headcount, job_classes and salary_band. ``a/a`` counts twice.
    """
    exploded = banded.select(F.explode(class_pieces("job_classes")).alias("type"), "headcount", "salary_band")
    return exploded.groupBy("type").agg(*band_measures(F.col("salary_band"), F.col("headcount")))


def city_salary_profile(banded: DataFrame) -> DataFrame:
    """Per full city code as written: headcount sum and postings per band."""
    return banded.groupBy(F.col("city_code").alias("type")).agg(*band_measures(F.col("salary_band"), F.col("headcount")))


def merge_counters(totals: DataFrame, deltas: DataFrame, key: list[str], salary: bool) -> DataFrame:
    """Add ``deltas`` to earlier ``totals`` column by column; a missing side adds 0."""
    value_cols = ["count", *BAND_COLUMNS] if salary else ["count"]
    both = totals.select(*key, *value_cols).unionByName(deltas.select(*key, *value_cols))
    return both.groupBy(*key).agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in value_cols])


def demand_counters(banded: DataFrame) -> DataFrame:
    """All four counters in one aggregation: ``metric, type, count, salary1..8``.

    Salary columns are null for ``education_count`` and ``job_count``.
    """
    hc = F.col("headcount").cast("bigint")
    band = F.col("salary_band")

    def row(metric, key, amount, b):
        return F.struct(F.lit(metric).alias("metric"), key.alias("type"), amount.alias("amount"), b.alias("band"))

    no_band = F.lit(None).cast("int")
    fixed = F.array(
        row("education_count", F.col("education"), F.lit(1).cast("bigint"), no_band),
        row("job_count", F.col("job_title"), hc, no_band),
        row("city_count", F.col("city_code"), hc, band),
    )
    fixed = F.filter(fixed, lambda r: (r["metric"] != "job_count") | (r["type"] != BLANK_TITLE))
    pieces = F.transform(class_pieces("job_classes"), lambda p: row("job_class_count", p, hc, band))
    rows = banded.select(F.inline(F.concat(fixed, pieces)))
    agg = rows.groupBy("metric", "type").agg(*band_measures(F.col("band"), F.col("amount")))
    is_salary = F.col("metric").isin(*SALARY_METRICS)
    return agg.select(
        "metric", "type", "count", *[F.when(is_salary, F.col(c)).alias(c) for c in BAND_COLUMNS]
    )


def education_share(counts: DataFrame) -> DataFrame:
    """Each type's percentage of the total, as a double.

    The total is a scalar subquery: computed once, then used as a constant.
    """
    total = counts.agg(F.sum("count").cast("double")).scalar()
    return counts.select("type", "count", (F.lit(100.0) * F.col("count") / total).alias("percent"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Dense 1-based position of every row under ``order``, without one-task sorting.

    Rows are range-partitioned by the ordering, numbered inside each partition,
    and shifted by the row counts of the partitions before them (a table with
    one row per partition). The ordering must be total for stable results.

    Range boundaries are sampled anew whenever a plan runs, so the partitioned
    rows are written once and both the positions and the counts come from them.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # offsets has one row per shuffle partition, a bound fixed by configuration
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def counter_order(counter: DataFrame) -> list[Column]:
    return [F.col("count").desc(), F.col("type").asc()]


def rank_counters(counter: DataFrame) -> DataFrame:
    """All rows ranked by count descending, ties to the smaller type."""
    ranked = global_rank(counter, counter_order(counter))
    return ranked.select("rank", *[c for c in counter.columns])


def top_counters(counter: DataFrame, n: int) -> DataFrame:
    """The n largest rows by count (ties to the smaller type), ranked 1..n.

    ``orderBy().limit()`` plans as a top-k; the window then runs on at most n rows.
    """
    top = counter.orderBy(*counter_order(counter)).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*counter_order(top)))).select(
        "rank", *counter.columns
    )


def salary_series(counter: DataFrame, id_columns: list[str]) -> DataFrame:
    """Eight rows per counter row: band 1..8, its label and the band's postings."""
    bands = F.array(
        *[
            F.struct(F.lit(i + 1).alias("band"), F.lit(label).alias("band_label"), F.col(column).cast("bigint").alias("postings"))
            for i, (column, label) in enumerate(zip(BAND_COLUMNS, BAND_LABELS))
        ]
    )
    return counter.select(*id_columns, F.inline(bands))


def resolve_regions(city_counters: DataFrame, regions: DataFrame, code_col: str = "city_code") -> DataFrame:
    """Attach province (``pro``) and city names to city codes.

    The province is the region whose code equals the first two characters. Its
    children are scanned in stored order: the first child whose code is not 4
    characters long makes the city the province's name (a municipality); the
    first child whose code equals the first four characters gives that child's
    name; if neither occurs, city is ''. Codes shorter than four characters and
    unknown provinces get null names. Rows are not regrouped.
    """
    prov = regions.select(F.col("code").alias("_pcode"), F.col("name").alias("_pname"), F.col("children").alias("_children"))
    code = F.col(code_col)
    keyed = city_counters.withColumn("_p2", F.when(F.length(code) >= 4, F.substring(code, 1, 2))).withColumn(
        "_p4", F.substring(code, 1, 4)
    )
    joined = keyed.join(bounded_broadcast(prov, MAX_BROADCAST_REGIONS), F.col("_p2") == F.col("_pcode"), "left")
    first_decider = F.get(F.filter("_children", lambda ch: (F.length(ch["code"]) != 4) | (ch["code"] == F.col("_p4"))), 0)
    decided = joined.withColumn("_decider", first_decider)
    decider = F.col("_decider")
    known = F.col("_pcode").isNotNull()
    city = (
        F.when(~known, F.lit(None).cast("string"))
        .when(decider.isNull(), F.lit(""))
        .when(F.length(decider.getField("code")) != 4, F.col("_pname"))
        .otherwise(decider.getField("name"))
    )
    return decided.withColumn("pro", F.when(known, F.col("_pname"))).withColumn("city", city).drop(
        "_p2", "_p4", "_pcode", "_pname", "_children", "_decider"
    )
