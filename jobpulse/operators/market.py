"""Comparing the job market across dimensions, weeks and skills.

Every operator sums within each task before its shuffle, so a hot city, class or skill
arrives as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.hashing import name_id
from jobpulse.operators.demand import BLANK_TITLE, band_measures, class_pieces
from jobpulse.session import bounded_broadcast

TOP_SKILLS = 10
MAX_BROADCAST_VOCABULARY = 1_000_000


def demand_cube(banded: DataFrame) -> DataFrame:
    """Openings and pay by every combination of job class, city and education, with subtotals.

    A dimension that a row sums over is null in it. In rows with a ``job_class`` a posting
    counts once for each piece equal to it, in the others exactly once.
    """
    measures = [F.count(F.lit(1)).alias("postings"), *band_measures(F.col("salary_band"), F.col("headcount"))]
    columns = ["city_code", "education", "headcount", "salary_band"]
    pieces = banded.select(F.explode(class_pieces("job_classes")).alias("job_class"), *columns)
    job_class, city, education = F.col("job_class"), F.col("city_code"), F.col("education")
    by_class = pieces.groupingSets([[job_class], [job_class, city], [job_class, education], [job_class, city, education]], job_class, city, education).agg(*measures)
    others = banded.select(*columns).cube("city_code", "education").agg(*measures).select(F.lit(None).cast("string").alias("job_class"), "*")
    return by_class.unionByName(others)


def week_of(moment: Column) -> Column:
    """Monday of a timestamp's week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))  # that day was a Thursday


def weekly_class_demand(postings: DataFrame) -> DataFrame:
    """``type, week_start, count, change, total``: openings of each job class by the week in which they arrived.

    ``change`` compares with the calendar week before, which counts as 0 when the
    class had no posting in it.
    """
    pieces = postings.select(F.explode(class_pieces("job_classes")).alias("type"), week_of(F.col("arrived_at")).alias("week_start"), "headcount")
    weeks = pieces.groupBy("type", "week_start").agg(F.sum("headcount").cast("bigint").alias("count"))
    by_week = Window.partitionBy("type").orderBy("week_start")
    before = F.when(F.lag("week_start").over(by_week) == F.date_sub("week_start", 7), F.lag("count").over(by_week)).otherwise(0)
    return weeks.select("type", "week_start", "count", (F.col("count") - before).alias("change"), F.sum("count").over(by_week).alias("total"))


def class_top_skills(postings: DataFrame, n: int = TOP_SKILLS) -> DataFrame:
    """``type, rank, skill, postings, share``: the skills that most postings of each job class ask for.

    A posting belongs once to each distinct class it lists; ties go to the smaller skill.
    """
    classes = postings.select(F.explode(F.array_distinct(class_pieces("job_classes"))).alias("type"), "skills")
    size = classes.groupBy("type").agg(F.count(F.lit(1)).alias("size"))
    asked = classes.select("type", F.explode("skills").alias("skill")).groupBy("type", "skill").agg(F.count(F.lit(1)).alias("postings"))
    order = Window.partitionBy("type").orderBy(F.desc("postings"), "skill")
    top = asked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.join(size, "type").select("type", "rank", "skill", "postings", (F.col("postings") / F.col("size")).alias("share"))


def title_skill_matrix(postings: DataFrame, vocabulary: DataFrame, dimensions: int) -> DataFrame:
    """``job_id, job_name, postings, counts, total``: how many postings of each title ask for each vocabulary term.

    Ids are derived from the titles, so they stay when postings are added.
    The blank title is left out; titles that ask for no known term have zeros.
    """
    titled = postings.where(F.col("job_title") != BLANK_TITLE)
    terms = bounded_broadcast(vocabulary.select(F.col("skill").alias("term"), "pos"), MAX_BROADCAST_VOCABULARY)
    asked = titled.select("job_title", F.explode("skills").alias("term")).join(terms, "term")
    cells = asked.groupBy("job_title", "pos").agg(F.count(F.lit(1)).alias("n"))
    known = cells.groupBy("job_title").agg(F.map_from_entries(F.collect_list(F.struct("pos", "n"))).alias("cells"))  # one entry for each term at most
    sizes = titled.groupBy("job_title").agg(F.count(F.lit(1)).alias("postings"))
    counts = F.transform(F.sequence(F.lit(0), F.lit(dimensions - 1)), lambda pos: F.coalesce(F.element_at("cells", pos), F.lit(0)).cast("bigint"))
    rows = sizes.join(known, "job_title", "left").select(name_id(F.col("job_title")).alias("job_id"), F.col("job_title").alias("job_name"), "postings", counts.alias("counts"))
    return rows.withColumn("total", F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b))


def skill_pay(banded: DataFrame) -> DataFrame:
    """``skill, postings, median_pay, pay_ratio``: what postings that ask for a skill pay.

    ``pay_ratio`` is the median of their pay relative to the median of their city, the first four characters of its
    code. Postings without a readable pay above 0 are left out. Medians are exact: equal values are counted before they are
    ranked, so a hot city or skill is as many rows as it has different values.
    """
    paid = banded.where("salary_mid > 0").select(F.substring("city_code", 1, 4).alias("city"), F.col("salary_mid").cast("double").alias("pay"), "skills")
    usual = exact_median(paid, "city", "pay").select("city", F.col("median").alias("usual"))
    cells = paid.select("city", "pay", F.explode("skills").alias("skill")).groupBy("city", "pay", "skill").agg(F.count(F.lit(1)).alias("n"))
    rated = cells.join(bounded_broadcast(usual, MAX_BROADCAST_VOCABULARY), "city").withColumn("ratio", F.col("pay") / F.col("usual"))
    pay = exact_median(rated, "skill", "pay", F.col("n")).select("skill", F.col("rows").alias("postings"), F.col("median").alias("median_pay"))
    return pay.join(exact_median(rated, "skill", "ratio", F.col("n")).select("skill", F.col("median").alias("pay_ratio")), "skill")


def exact_median(rows: DataFrame, key: str, value: str, times: Column | None = None) -> DataFrame:
    """``key, rows, median``: the middle value, or the mean of the two middle ones, of rows that each count ``times``."""
    values = rows.groupBy(key, value).agg((F.count(F.lit(1)) if times is None else F.sum(times)).alias("n"))
    upto = Window.partitionBy(key).orderBy(value)
    placed = values.withColumn("end", F.sum("n").over(upto)).withColumn("rows", F.sum("n").over(Window.partitionBy(key)))
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    start = F.col("end") - F.col("n")
    holds = lambda at: (start < at) & (at <= F.col("end"))
    middle = placed.where(holds(low) | holds(high))
    return middle.groupBy(key).agg(F.max("rows").alias("rows"), ((F.min(value) + F.max(value)) / 2).alias("median"))
