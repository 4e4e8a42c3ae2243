"""Parsing raw posting lines.

A line is identified by ``(file_name, line_no)``; exact copies of a row (a file
listed twice) count once, while the same text on another line is a repost and
counts again. A valid posting has exactly 20 fields after a JVM-style split
(see :func:`jobpulse.functions.text.split_fields`) and a headcount that is a
signed ASCII integer fitting 32 bits. Everything else is a reject with a reason,
so a bad line is visible instead of failing a batch.

Each line is split once, in a projection: a valid line becomes a one-element
array of its parsed fields and ``inline`` emits it, so no filter on an
expression of the split is pushed below the projection (which would split the
line again). Only the six fields the counters use leave the projection, so the
de-duplication shuffle moves narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.salary import salary_band, salary_bounds, salary_midpoint
from jobpulse.functions.text import field, split_fields, strict_int

N_FIELDS = 20

# Posting field positions (0-based) read by the demand counters.
POSTING_CODE, HEADCOUNT, JOB_CLASSES, JOB_TITLE, SKILLS, CITY_CODE, SALARY, EDUCATION = 0, 3, 5, 9, 10, 12, 15, 17

# Education synonyms folded onto one key: both mean "no requirement".
EDUCATION_SYNONYMS = {"学历不限": "不限"}

POSTING_COLUMNS = ["file_name", "line_no", "headcount", "job_classes", "job_title", "city_code", "salary", "education"]


def dedupe_lines(df: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``; copies of a row are identical.

    All columns are the key, so the rows are hashed and not sorted.
    """
    return df.distinct()


def normalize_education(col):
    expr = None
    for raw, folded in EDUCATION_SYNONYMS.items():
        expr = (F.when(col == raw, F.lit(folded)) if expr is None else expr.when(col == raw, F.lit(folded)))
    return expr.otherwise(col)


def _split(lines: DataFrame, *carried: str) -> DataFrame:
    fields = split_fields(F.col("value"), ",")
    return lines.select("file_name", "line_no", *carried, "value", fields.alias("_f")).withColumn("_n", F.size("_f"))


def skill_tokens(raw: Column) -> Column:
    """The sorted set of skills in a skills field; none for null or ''."""
    tokens = F.when(raw.isNull() | (raw == ""), F.array().cast("array<string>")).otherwise(split_fields(raw, ";"))
    return F.sort_array(F.array_distinct(tokens))


# Further fields of a posting, for the jobs that need them.
FURTHER_FIELDS = {
    "posting_code": lambda f: field(f, POSTING_CODE),
    "skills": lambda f: skill_tokens(field(f, SKILLS)),
}


def parse_postings(lines: DataFrame, dedupe: bool = True, further: list[str] = (), carried: list[str] = ()) -> DataFrame:
    """Valid postings with the six counter fields, education folded.

    Columns: file_name, line_no, the ``carried`` columns of the line, headcount int, job_classes, job_title,
    city_code, salary, education, and the ``further`` fields that are asked for.
    """
    f = F.col("_f")
    headcount = strict_int(field(f, HEADCOUNT))
    parsed = F.struct(
        headcount.alias("headcount"),
        field(f, JOB_CLASSES).alias("job_classes"),
        field(f, JOB_TITLE).alias("job_title"),
        field(f, CITY_CODE).alias("city_code"),
        field(f, SALARY).alias("salary"),
        normalize_education(field(f, EDUCATION)).alias("education"),
        *[FURTHER_FIELDS[name](f).alias(name) for name in further],
    )
    valid = (F.col("_n") == N_FIELDS) & headcount.isNotNull()
    out = _split(lines, *carried).select("file_name", "line_no", *carried, F.inline(F.when(valid, F.array(parsed))))
    return dedupe_lines(out) if dedupe else out


def posting_rejects(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Lines the demand job refuses: reason ``field_count`` or ``headcount``.

    Columns: file_name, line_no, reason, n_fields int, value.
    """
    s = _split(lines)
    head_ok = strict_int(field(F.col("_f"), HEADCOUNT)).isNotNull()
    reason = F.when(F.col("_n") != N_FIELDS, F.lit("field_count")).when(~head_ok, F.lit("headcount"))
    out = s.select("file_name", "line_no", reason.alias("reason"), F.col("_n").cast("int").alias("n_fields"), "value").where(
        F.col("reason").isNotNull()
    )
    return dedupe_lines(out) if dedupe else out


def with_salary(postings: DataFrame) -> DataFrame:
    """Add salary_min, salary_max, salary_mid (bigint) and salary_band (int)."""
    lo, hi = salary_bounds(F.col("salary"))
    return (
        postings.withColumn("salary_min", lo)
        .withColumn("salary_max", hi)
        .withColumn("salary_mid", salary_midpoint(F.col("salary_min"), F.col("salary_max")))
        .withColumn("salary_band", salary_band(F.col("salary_mid")))
    )


def salary_bands(postings: DataFrame) -> DataFrame:
    """Per valid posting: salary text, bounds, midpoint and band."""
    return with_salary(postings).select(
        "file_name", "line_no", "salary", "salary_min", "salary_max", "salary_mid", "salary_band"
    )


def skill_sets(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct skills of every line, whatever its field count.

    Field 10 split at ``;`` with trailing empty tokens dropped; tokens are not
    trimmed and are case-sensitive; a line with fewer than 11 fields or an empty
    field 10 has no skills. The set is sorted in binary string order.
    Columns: file_name, line_no, skills array<string>.
    """
    # both steps leave through a generator, so no later filter on the set splits the line again
    raw = F.struct(field(split_fields(F.col("value"), ","), SKILLS).alias("_raw"))
    with_raw = lines.select("file_name", "line_no", F.inline(F.array(raw)))
    out = with_raw.select("file_name", "line_no", F.inline(F.array(F.struct(skill_tokens(F.col("_raw")).alias("skills")))))
    return dedupe_lines(out) if dedupe else out
