"""Demand jobs: posting lines in, dashboard counters out.

Every job takes the folder holding the Parquet tables and returns a DataFrame.
Jobs that publish a table write it to ``out_dir``, by default a new scratch folder.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both.

The four counters share one parse and one aggregation shuffle
(:func:`demand_counters`): each posting is fanned out into one row per counter
it feeds, then a single ``groupBy(metric, type)`` with partial aggregation
computes all totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators import demand as D
from jobpulse.operators.postings import parse_postings, posting_rejects, salary_bands, with_salary
from jobpulse.session import scratch_path, stored
from jobpulse.sources.tables import read_table, stream_path
from jobpulse.streaming.counter_store import compact, read_totals
from jobpulse.streaming.demand_stream import read_feed, run_until_caught_up, start_quarantine

METRICS = D.METRICS
SALARY_METRICS = D.SALARY_METRICS
demand_counters = D.demand_counters
COUNTER_COLUMNS = ["metric", "type", "count", *D.BAND_COLUMNS]


def posting_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posting_lines").select("file_name", "line_no", "value")


def banded_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_salary(parse_postings(posting_lines(spark, tables_dir)))


# ---------------------------------------------------------------- parsing


def posting_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid postings with the six counter fields."""
    return parse_postings(posting_lines(spark, tables_dir))


def posting_rejects_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every refused line with its reason and field count, written to a quarantine table."""
    return stored(posting_rejects(posting_lines(spark, tables_dir)), out_dir or scratch_path(spark, "posting-rejects"))


def salary_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary bounds, midpoint and band of every valid posting."""
    return salary_bands(parse_postings(posting_lines(spark, tables_dir)))


# ---------------------------------------------------------------- counters


def education_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.education_counts(parse_postings(posting_lines(spark, tables_dir)))


def job_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.job_demand(parse_postings(posting_lines(spark, tables_dir)))


def job_class_salary_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.job_class_salary_profile(banded_postings(spark, tables_dir))


def city_salary_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.city_salary_profile(banded_postings(spark, tables_dir))


def counter_store_totals(docs: DataFrame) -> DataFrame:
    """Sum the documents of each (collection, type) of an earlier counter store."""
    is_salary = F.col("collection").isin(*SALARY_METRICS)
    return docs.groupBy("collection", "type").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("count").cast("bigint").alias("count"),
        *[
            F.when(F.first(is_salary), F.sum(F.coalesce(F.col(c), F.lit(0)))).cast("bigint").alias(c)
            for c in D.BAND_COLUMNS
        ],
    )


def demand_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four counters of the whole table in one pass: ``metric, type, count, salary1..8``.

    The batch form of what the stream keeps; a full recount for backfills.
    """
    return demand_counters(banded_postings(spark, tables_dir))


def counter_store_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counter_store_totals(read_table(spark, tables_dir, "counter_docs"))


def backfill_counters(earlier_docs: DataFrame, deltas: DataFrame) -> DataFrame:
    """Earlier store totals plus a batch's counters, per (collection, type)."""
    earlier = counter_store_totals(earlier_docs).drop("n_docs")
    delta = deltas.withColumnRenamed("metric", "collection")
    merged = D.merge_counters(earlier, delta, ["collection", "type"], salary=True)
    is_salary = F.col("collection").isin(*SALARY_METRICS)
    return merged.select("collection", "type", "count", *[F.when(is_salary, F.col(c)).alias(c) for c in D.BAND_COLUMNS])


def demand_counters_backfill_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged totals, written as a new store table with a folder for each collection."""
    docs = read_table(spark, tables_dir, "counter_docs")
    merged = backfill_counters(docs, demand_counters(banded_postings(spark, tables_dir)))
    return stored(merged, out_dir or scratch_path(spark, "counter-store"), "collection")


# ---------------------------------------------------------------- dashboard shapes


def education_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.education_share(education_counts_job(spark, tables_dir))


def rank_job_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.rank_counters(job_class_salary_profile_job(spark, tables_dir))


def top_job_classes_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return D.top_counters(job_class_salary_profile_job(spark, tables_dir), n)


def city_counter_names_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """City counters with region names, published as a new table; the counters stay as they are."""
    counters = city_salary_profile_job(spark, tables_dir).withColumnRenamed("type", "city_code")
    named = D.resolve_regions(counters, read_table(spark, tables_dir, "region_codes"))
    return stored(named.select("city_code", "pro", "city", "count", *D.BAND_COLUMNS), out_dir or scratch_path(spark, "city-names"))


def city_demand_top10_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n cities with most openings, with band counts and region names."""
    top = D.top_counters(city_salary_profile_job(spark, tables_dir), n).withColumnRenamed("type", "city_code")
    named = D.resolve_regions(top, read_table(spark, tables_dir, "region_codes"))
    return named.select("rank", "city_code", "pro", "city", "count", *D.BAND_COLUMNS)


def city_pay_series_top10_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = city_demand_top10_job(spark, tables_dir)
    series = D.salary_series(top, ["city_code", "rank", "pro", "city"])
    return series.select("city_code", "rank", "pro", "city", "band", "band_label", "postings")


def job_class_pay_series_top20_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = top_job_classes_job(spark, tables_dir)
    return D.salary_series(top, ["type", "rank"]).select("type", "rank", "band", "band_label", "postings")


def city_salary_quantiles_approx_job(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th/50th/90th percentile midpoints per city.

    ``percentile_approx`` keeps a mergeable quantile sketch per key, so the hot
    city is summarised in every task before the shuffle; rank error is
    ``n / accuracy``.
    """
    mids = banded_postings(spark, tables_dir).where(F.col("salary_mid").isNotNull())
    q = F.percentile_approx("salary_mid", [0.1, 0.5, 0.9], accuracy)
    agg = mids.groupBy("city_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "city_code",
        "n",
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(["p10", "p50", "p90"])],
    )


def counter_store_compaction_job(spark: SparkSession, tables_dir: str, totals_dir: str | None = None) -> DataFrame:
    """Fold what a counter stream wrote batch by batch into one table of current totals, and read it."""
    totals_dir = totals_dir or scratch_path(spark, "counter-totals")
    compact(spark, read_table(spark, tables_dir, "counter_batches"), totals_dir)
    return read_totals(spark, totals_dir)


def posting_rejects_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Postings with an unreadable headcount, quarantined by a stream over the posting files."""
    out_dir = out_dir or scratch_path(spark, "posting-rejects")
    feed = read_feed(spark, stream_path(tables_dir, "posting_lines"))
    run_until_caught_up([start_quarantine(feed, f"{out_dir}/quarantine", f"{out_dir}/checkpoints", {"availableNow": True})])
    return spark.read.parquet(f"{out_dir}/quarantine")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Valid postings: JVM split semantics, strict headcount, one row per (file_name, line_no).
POSTING_FIELDS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT file_name, line_no, value FROM posting_lines
), split AS (
  SELECT file_name, line_no, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM lines
)
SELECT file_name, line_no,
       CAST(f[4] AS INTEGER) AS headcount,
       f[6] AS job_classes, f[10] AS job_title, f[13] AS city_code, f[16] AS salary,
       CASE WHEN f[18] = '学历不限' THEN '不限' ELSE f[18] END AS education
FROM split
WHERE len(f) = 20 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
"""

POSTING_REJECTS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT file_name, line_no, value FROM posting_lines
), split AS (
  SELECT file_name, line_no, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM lines
)
SELECT file_name, line_no,
       CASE WHEN len(f) <> 20 THEN 'field_count' ELSE 'headcount' END AS reason,
       CAST(len(f) AS INTEGER) AS n_fields, value
FROM split
WHERE len(f) <> 20 OR NOT coalesce(regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false)
"""

SALARY_BANDS_SQL = (
    r"""
WITH pf AS ("""
    + POSTING_FIELDS_SQL
    + r"""), b AS (
  SELECT file_name, line_no, salary,
         regexp_full_match(coalesce(salary, ''), '(\+?[0-9]+)-(\+?[0-9]+)(\?|-+)?') AS ok,
         TRY_CAST(regexp_extract(salary, '^(\+?[0-9]+)-(\+?[0-9]+)', 1) AS INTEGER) AS lo,
         TRY_CAST(regexp_extract(salary, '^(\+?[0-9]+)-(\+?[0-9]+)', 2) AS INTEGER) AS hi
  FROM pf
), m AS (
  SELECT file_name, line_no, salary,
         CASE WHEN ok AND lo IS NOT NULL AND hi IS NOT NULL THEN CAST(lo AS BIGINT) END AS salary_min,
         CASE WHEN ok AND lo IS NOT NULL AND hi IS NOT NULL THEN CAST(hi AS BIGINT) END AS salary_max
  FROM b
)
SELECT file_name, line_no, salary, salary_min, salary_max,
       CAST((salary_min + salary_max) // 2 AS BIGINT) AS salary_mid,
       CAST(CASE WHEN salary_min IS NULL THEN NULL
            WHEN (salary_min + salary_max) // 2 < 3000 THEN 1
            WHEN (salary_min + salary_max) // 2 < 5000 THEN 2
            WHEN (salary_min + salary_max) // 2 < 8000 THEN 3
            WHEN (salary_min + salary_max) // 2 < 10000 THEN 4
            WHEN (salary_min + salary_max) // 2 < 15000 THEN 5
            WHEN (salary_min + salary_max) // 2 < 20000 THEN 6
            WHEN (salary_min + salary_max) // 2 < 30000 THEN 7
            ELSE 8 END AS INTEGER) AS salary_band
FROM m
"""
)

_BANDED_SQL = (
    "WITH pf AS ("
    + POSTING_FIELDS_SQL
    + "), sb AS ("
    + SALARY_BANDS_SQL
    + "), banded AS (SELECT pf.*, sb.salary_band, sb.salary_mid FROM pf JOIN sb USING (file_name, line_no))"
)

_BAND_SUMS = ",\n".join(
    f"CAST(count(*) FILTER (WHERE salary_band = {i}) AS BIGINT) AS salary{i}_count" for i in range(1, 9)
)

EDUCATION_COUNTS_SQL = (
    "WITH pf AS (" + POSTING_FIELDS_SQL + ") SELECT education AS type, CAST(count(*) AS BIGINT) AS count FROM pf GROUP BY 1"
)

JOB_DEMAND_SQL = (
    "WITH pf AS ("
    + POSTING_FIELDS_SQL
    + ") SELECT job_title AS type, CAST(sum(headcount) AS BIGINT) AS count FROM pf WHERE job_title <> ' ' GROUP BY 1"
)

_PIECES_SQL = r"""
pieces AS (
  SELECT p.type, headcount, salary_band
  FROM banded,
       LATERAL (SELECT unnest(CASE WHEN job_classes = '' THEN ['']
                                   WHEN rtrim(job_classes, '/') = '' THEN []::VARCHAR[]
                                   ELSE string_split(rtrim(job_classes, '/'), '/') END) AS type) p
)
"""

JOB_CLASS_SALARY_PROFILE_SQL = (
    _BANDED_SQL
    + ", "
    + _PIECES_SQL
    + "SELECT type, CAST(sum(headcount) AS BIGINT) AS count, "
    + _BAND_SUMS
    + " FROM pieces GROUP BY type"
)

CITY_SALARY_PROFILE_SQL = (
    _BANDED_SQL
    + " SELECT city_code AS type, CAST(sum(headcount) AS BIGINT) AS count, "
    + _BAND_SUMS
    + " FROM banded GROUP BY city_code"
)

COUNTER_STORE_TOTALS_SQL = (
    "SELECT collection, type, CAST(count(*) AS BIGINT) AS n_docs, CAST(sum(count) AS BIGINT) AS count, "
    + ", ".join(
        f"CASE WHEN collection IN ('job_class_count', 'city_count') THEN CAST(sum(coalesce(salary{i}_count, 0)) AS BIGINT) END AS salary{i}_count"
        for i in range(1, 9)
    )
    + " FROM counter_docs GROUP BY collection, type"
)

EDUCATION_SHARE_SQL = (
    "WITH ec AS ("
    + EDUCATION_COUNTS_SQL
    + ") SELECT type, count, 100.0 * count / (SELECT sum(count) FROM ec) AS percent FROM ec"
)

RANK_JOB_CLASSES_SQL = (
    "WITH c AS ("
    + JOB_CLASS_SALARY_PROFILE_SQL
    + ") SELECT CAST(row_number() OVER (ORDER BY count DESC, type) AS INTEGER) AS rank, * FROM c"
)

TOP_JOB_CLASSES_SQL = "SELECT * FROM (" + RANK_JOB_CLASSES_SQL + ") WHERE rank <= 20"

_NAMES_SQL = r"""
SELECT c.*, r.name AS pro,
       CASE WHEN r.code IS NULL THEN NULL
            WHEN d.decider IS NULL THEN ''
            WHEN length(d.decider.code) <> 4 THEN r.name
            ELSE d.decider.name END AS city
FROM c LEFT JOIN region_codes r
  ON length(c.city_code) >= 4 AND r.code = substr(c.city_code, 1, 2),
LATERAL (SELECT list_filter(r.children, lambda ch: length(ch.code) <> 4 OR ch.code = substr(c.city_code, 1, 4))[1] AS decider) d
"""

CITY_COUNTER_NAMES_SQL = (
    "WITH c0 AS ("
    + CITY_SALARY_PROFILE_SQL
    + "), c AS (SELECT type AS city_code, * EXCLUDE (type) FROM c0), named AS ("
    + _NAMES_SQL
    + ") SELECT city_code, pro, city, count, "
    + ", ".join(f"salary{i}_count" for i in range(1, 9))
    + " FROM named"
)

CITY_DEMAND_TOP10_SQL = (
    "WITH n AS ("
    + CITY_COUNTER_NAMES_SQL
    + ") SELECT CAST(row_number() OVER (ORDER BY count DESC, city_code) AS INTEGER) AS rank, city_code, pro, city, count, "
    + ", ".join(f"salary{i}_count" for i in range(1, 9))
    + " FROM n ORDER BY count DESC, city_code LIMIT 10"
)

_LABELS_SQL = "['0-3k', '3k-5k', '5k-8k', '8k-10k', '10k-15k', '15k-20k', '20k-30k', '30k以上']"

CITY_PAY_SERIES_TOP10_SQL = (
    "WITH t AS ("
    + CITY_DEMAND_TOP10_SQL
    + ") SELECT city_code, rank, pro, city, b.band, ("
    + _LABELS_SQL
    + ")[b.band] AS band_label, CAST([salary1_count, salary2_count, salary3_count, salary4_count, salary5_count, "
    "salary6_count, salary7_count, salary8_count][b.band] AS BIGINT) AS postings "
    "FROM t, (SELECT CAST(range AS INTEGER) AS band FROM range(1, 9)) b"
)

JOB_CLASS_PAY_SERIES_TOP20_SQL = (
    "WITH t AS ("
    + TOP_JOB_CLASSES_SQL
    + ") SELECT type, rank, b.band, ("
    + _LABELS_SQL
    + ")[b.band] AS band_label, CAST([salary1_count, salary2_count, salary3_count, salary4_count, salary5_count, "
    "salary6_count, salary7_count, salary8_count][b.band] AS BIGINT) AS postings "
    "FROM t, (SELECT CAST(range AS INTEGER) AS band FROM range(1, 9)) b"
)

DEMAND_COUNTERS_SQL = (
    _BANDED_SQL
    + ", "
    + _PIECES_SQL
    + ", rows AS ("
    "SELECT 'education_count' AS metric, education AS type, 1 AS amount, NULL::INTEGER AS band FROM banded "
    "UNION ALL SELECT 'job_count', job_title, headcount, NULL FROM banded WHERE job_title <> ' ' "
    "UNION ALL SELECT 'job_class_count', type, headcount, salary_band FROM pieces "
    "UNION ALL SELECT 'city_count', city_code, headcount, salary_band FROM banded) "
    "SELECT metric, type, CAST(sum(amount) AS BIGINT) AS count, "
    + ", ".join(
        f"CASE WHEN metric IN ('job_class_count', 'city_count') THEN CAST(count(*) FILTER (WHERE band = {i}) AS BIGINT) END AS salary{i}_count"
        for i in range(1, 9)
    )
    + " FROM rows GROUP BY metric, type"
)

DEMAND_COUNTERS_BACKFILL_SQL = (
    "WITH e AS ("
    + COUNTER_STORE_TOTALS_SQL
    + "), d AS ("
    + DEMAND_COUNTERS_SQL
    + "), u AS (SELECT collection, type, count, "
    + ", ".join(f"salary{i}_count" for i in range(1, 9))
    + " FROM e UNION ALL SELECT metric, type, count, "
    + ", ".join(f"salary{i}_count" for i in range(1, 9))
    + " FROM d) SELECT collection, type, CAST(sum(count) AS BIGINT) AS count, "
    + ", ".join(
        f"CASE WHEN collection IN ('job_class_count', 'city_count') THEN CAST(sum(coalesce(salary{i}_count, 0)) AS BIGINT) END AS salary{i}_count"
        for i in range(1, 9)
    )
    + " FROM u GROUP BY collection, type"
)

COUNTER_STORE_COMPACTION_SQL = (
    "SELECT metric, type, batch_id AS last_batch, count, "
    + ", ".join(f"salary{i}_count" for i in range(1, 9))
    + " FROM (SELECT *, row_number() OVER (PARTITION BY metric, type ORDER BY batch_id DESC) AS n FROM counter_batches) WHERE n = 1"
)

POSTING_REJECTS_STREAM_SQL = "SELECT * FROM (" + POSTING_REJECTS_SQL + ") WHERE reason = 'headcount'"
