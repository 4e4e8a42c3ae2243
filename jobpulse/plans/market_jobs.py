"""Market comparison jobs: posting lines in, demand by dimension, week, skill and title out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators import market as M
from jobpulse.operators.postings import parse_postings, with_salary
from jobpulse.plans import demand_jobs, skill_jobs
from jobpulse.session import scratch_path, stored
from jobpulse.sources.tables import read_table, table_path


def _postings(spark: SparkSession, tables_dir: str, further: list[str] = (), carried: list[str] = ()) -> DataFrame:
    return parse_postings(read_table(spark, tables_dir, "posting_lines"), further=further, carried=carried)


def demand_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Openings and pay by job class, city and education, with all subtotals."""
    return M.demand_cube(with_salary(_postings(spark, tables_dir)))


def job_class_weekly_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New openings of each job class by week, with the change from the week before."""
    return M.weekly_class_demand(_postings(spark, tables_dir, carried=["arrived_at"]))


def job_class_top_skills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten skills that each job class asks for most."""
    return M.class_top_skills(_postings(spark, tables_dir, further=["skills"]))


def skill_pay_premium_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typical pay of postings that ask for a skill, also relative to their city."""
    return M.skill_pay(with_salary(_postings(spark, tables_dir, further=["skills"])))


def job_skill_matrix_build_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The job × skill count matrix of all postings.

    Writes it below ``out_dir``, by default a new scratch folder, as the table ``job_skill_counts`` that the clustering jobs read.
    """
    vocabulary = read_table(spark, tables_dir, "skill_vocabulary")
    dimensions = (vocabulary.agg(F.max("pos")).first()[0] or 0) + 1
    matrix = M.title_skill_matrix(_postings(spark, tables_dir, further=["skills"]), vocabulary, dimensions)
    written = stored(
        matrix.withColumn("counts", F.col("counts").cast("array<string>")), table_path(out_dir or scratch_path(spark, "count-matrix"), "job_skill_counts")
    )
    return written.withColumn("counts", F.col("counts").cast("array<bigint>"))




# ---------------------------------------------------------------- reference SQL (DuckDB)

_CUBE_COLUMNS = "city_code, education, CAST(count(*) AS BIGINT) AS postings, CAST(sum(headcount) AS BIGINT) AS count, " + demand_jobs._BAND_SUMS

_CLASSES_SQL = "unnest(CASE WHEN job_classes = '' THEN [''] WHEN rtrim(job_classes, '/') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(job_classes, '/'), '/') END)"

DEMAND_CUBE_SQL = (
    demand_jobs._BANDED_SQL
    + f", p AS (SELECT {_CLASSES_SQL} AS job_class, * FROM banded) "
    + f"SELECT job_class, {_CUBE_COLUMNS} FROM p GROUP BY GROUPING SETS ((job_class), (job_class, city_code), (job_class, education), (job_class, city_code, education)) "
    + f"UNION ALL SELECT NULL, {_CUBE_COLUMNS} FROM banded GROUP BY CUBE (city_code, education)"
)

JOB_CLASS_WEEKLY_DEMAND_SQL = (
    "WITH pf AS ("
    + demand_jobs.POSTING_FIELDS_SQL
    + "), arrived AS (SELECT DISTINCT file_name, line_no, CAST(date_trunc('week', arrived_at AT TIME ZONE 'UTC') AS DATE) AS week_start FROM posting_lines), "
    + f"p AS (SELECT {_CLASSES_SQL} AS type, headcount, week_start FROM pf JOIN arrived USING (file_name, line_no)), "
    + "w AS (SELECT type, week_start, CAST(sum(headcount) AS BIGINT) AS count FROM p GROUP BY ALL) "
    + "SELECT a.type, a.week_start, a.count, CAST(a.count - coalesce(b.count, 0) AS BIGINT) AS change, "
    + "CAST(sum(a.count) OVER (PARTITION BY a.type ORDER BY a.week_start) AS BIGINT) AS total "
    + "FROM w a LEFT JOIN w b ON b.type = a.type AND b.week_start = a.week_start - 7"
)

_SKILLED_SQL = "s AS (" + skill_jobs.POSTING_SKILL_SETS_SQL + ")"

JOB_CLASS_TOP_SKILLS_SQL = (
    "WITH pf AS ("
    + demand_jobs.POSTING_FIELDS_SQL
    + f"), {_SKILLED_SQL}, c AS (SELECT DISTINCT file_name, line_no, {_CLASSES_SQL} AS type FROM pf), "
    + "n AS (SELECT type, count(*) AS size FROM c GROUP BY type), "
    + "k AS (SELECT type, skill, count(*) AS postings FROM (SELECT type, unnest(skills) AS skill FROM c JOIN s USING (file_name, line_no)) GROUP BY ALL), "
    + "r AS (SELECT *, row_number() OVER (PARTITION BY type ORDER BY postings DESC, skill) AS rank FROM k) "
    + "SELECT type, CAST(rank AS INTEGER) AS rank, skill, CAST(postings AS BIGINT) AS postings, postings / size AS share FROM r JOIN n USING (type) WHERE rank <= 10"
)

SKILL_PAY_PREMIUM_SQL = (
    demand_jobs._BANDED_SQL
    + f", {_SKILLED_SQL}, b AS (SELECT file_name, line_no, salary_mid, salary_mid / median(salary_mid) OVER (PARTITION BY substr(city_code, 1, 4)) AS ratio FROM banded WHERE salary_mid > 0) "
    + "SELECT skill, CAST(count(*) AS BIGINT) AS postings, CAST(median(salary_mid) AS DOUBLE) AS median_pay, median(ratio) AS pay_ratio "
    + "FROM (SELECT unnest(skills) AS skill, salary_mid, ratio FROM b JOIN s USING (file_name, line_no)) GROUP BY skill"
)
