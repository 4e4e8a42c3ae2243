"""Demand counters on built posting lines, including odd rows."""

from pyspark.sql import functions as F

from jobpulse.operators import demand as D
from jobpulse.operators.postings import parse_postings, posting_rejects, skill_sets, with_salary


def line(headcount, classes, title, city, salary, education, skills="x"):
    fields = ["x"] * 20
    fields[3], fields[5], fields[9], fields[10] = headcount, classes, title, skills
    fields[12], fields[15], fields[17] = city, salary, education
    return ",".join(fields)


def lines_df(spark, values, file_name="f.csv"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no int, value string")


BASIC = [
    line("3", "dev/ops", "engineer", "320100", "8000-12000", "本科"),
    line("2", "dev", " ", "320100", "negotiable", "学历不限"),
    line("1", "ops/ops/", "engineer", "110100", "2000-4000?", "不限"),
]


def test_counters_of_three_postings(spark):
    banded = with_salary(parse_postings(lines_df(spark, BASIC)))
    edu = {r["type"]: r["count"] for r in D.education_counts(banded).collect()}
    assert edu == {"本科": 1, "不限": 2}
    jobs = {r["type"]: r["count"] for r in D.job_demand(banded).collect()}
    assert jobs == {"engineer": 4}
    classes = {r["type"]: r for r in D.job_class_salary_profile(banded).collect()}
    assert classes["dev"]["count"] == 5 and classes["dev"]["salary5_count"] == 1
    assert classes["ops"]["count"] == 5 and classes["ops"]["salary2_count"] == 2 and classes["ops"]["salary5_count"] == 1
    cities = {r["type"]: r for r in D.city_salary_profile(banded).collect()}
    assert cities["320100"]["count"] == 5 and cities["320100"]["salary5_count"] == 1
    assert cities["110100"]["count"] == 1 and cities["110100"]["salary2_count"] == 1


def test_field_count_and_headcount_rejects(spark):
    good = line("1", "a", "t", "320100", "1-2", "本科")
    values = [
        good,
        good + ",,",  # surplus trailing commas are accepted
        ",".join(["x"] * 19),  # 19 fields
        ",".join(["x"] * 21),  # 21 fields
        ",".join(["x"] * 19) + ",",  # empty 20th field
        line("1", '"a,b"', "t", "320100", "1-2", "本科"),  # a quoted comma adds a field
        line("headcount", "a", "t", "c", "s", "e"),  # header row
        line(" 5", "a", "t", "c", "s", "e"),
        line("2.0", "a", "t", "c", "s", "e"),
        line("99999999999", "a", "t", "c", "s", "e"),
        "",
        ",,,,",
    ]
    df = lines_df(spark, values)
    ok = sorted(r["line_no"] for r in parse_postings(df).collect())
    assert ok == [1, 2]
    rej = {r["line_no"]: (r["reason"], r["n_fields"]) for r in posting_rejects(df).collect()}
    assert rej == {
        3: ("field_count", 19),
        4: ("field_count", 21),
        5: ("field_count", 19),
        6: ("field_count", 21),
        7: ("headcount", 20),
        8: ("headcount", 20),
        9: ("headcount", 20),
        10: ("headcount", 20),
        11: ("field_count", 1),
        12: ("field_count", 0),
    }


def test_exact_copies_count_once_and_reposts_count_again(spark):
    text = line("4", "a", "t", "320100", "1-2", "本科")
    rows = [("f1", 1, text), ("f1", 1, text), ("f2", 7, text)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, value string")
    demand = {r["type"]: r["count"] for r in D.job_demand(parse_postings(df)).collect()}
    assert demand == {"t": 8}


def test_class_pieces_follow_split_rules(spark):
    values = [
        line("1", "", "t", "c", "s", "e"),
        line("1", "///", "t", "c", "s", "e"),
        line("1", "a/a", "t", "c", "s", "e"),
        line("1", " a /b/", "t", "c", "s", "e"),
    ]
    banded = with_salary(parse_postings(lines_df(spark, values)))
    got = {r["type"]: r["count"] for r in D.job_class_salary_profile(banded).collect()}
    assert got == {"": 1, "a": 2, " a ": 1, "b": 1}


def test_regions_follow_child_order(spark):
    regions = spark.createDataFrame(
        [("32", "East", [("3201", "Port")]), ("11", "Capital", [("110101", "Ward")]), ("33", "Empty", [])],
        "code string, name string, children array<struct<code:string,name:string>>",
    )
    codes = spark.createDataFrame([(c,) for c in ["320100", "110100", "329900", "990100", "32", "", "330100"]], "city_code string")
    got = {r["city_code"]: (r["pro"], r["city"]) for r in D.resolve_regions(codes, regions).collect()}
    assert got == {
        "320100": ("East", "Port"),
        "110100": ("Capital", "Capital"),
        "329900": ("East", ""),
        "990100": (None, None),
        "32": (None, None),
        "": (None, None),
        "330100": ("Empty", ""),
    }


def test_top_counters_break_ties_by_type(spark):
    counter = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "type string, count bigint")
    got = [(r["rank"], r["type"]) for r in D.top_counters(counter, 3).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]
    ranked = [(r["rank"], r["type"]) for r in D.rank_counters(counter).orderBy("rank").collect()]
    assert ranked == [(1, "c"), (2, "a"), (3, "b"), (4, "d")]


def test_global_rank_over_many_partitions(spark):
    counter = spark.range(0, 5000).select(F.col("id").cast("string").alias("type"), (F.col("id") % 37).alias("count"))
    got = D.rank_counters(counter.repartition(13)).collect()
    want = sorted(((-r["count"], r["type"]) for r in counter.collect()))
    by_rank = sorted(got, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 5001))
    assert [(-r["count"], r["type"]) for r in by_rank] == want


def test_ranks_are_distinct_with_further_columns(spark):
    bands = [(F.col("id") % (i + 2)).alias(f"salary{i}_count") for i in range(1, 9)]
    counter = spark.range(0, 20_000).select(F.md5(F.col("id").cast("string")).alias("type"), (F.col("id") * 7919 % 5003).alias("count"), *bands)
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        got = sorted(D.rank_counters(counter.repartition(13)).collect(), key=lambda r: r["rank"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r["rank"] for r in got] == list(range(1, 20_001))
    order = [(-r["count"], r["type"]) for r in got]
    assert order == sorted(order)


def test_salary_series_has_eight_labelled_rows(spark):
    counter = spark.createDataFrame(
        [("x", 3, 1, 0, 0, 0, 0, 0, 0, 2)], "type string, count bigint, " + ", ".join(f"salary{i}_count bigint" for i in range(1, 9))
    )
    rows = D.salary_series(counter, ["type"]).orderBy("band").collect()
    assert [r["band"] for r in rows] == list(range(1, 9))
    assert rows[-1]["band_label"] == "30k以上" and rows[-1]["postings"] == 2 and rows[0]["postings"] == 1


def test_skill_sets_split_field_ten(spark):
    values = [
        line("1", "a", "t", "c", "s", "e", skills="java;sql;java"),
        line("1", "a", "t", "c", "s", "e", skills="a;;b;"),
        line("1", "a", "t", "c", "s", "e", skills=""),
        "only,three,fields",
        line("1", "a", "t", "c", "s", "e", skills="Java;java "),
    ]
    got = {r["line_no"]: r["skills"] for r in skill_sets(lines_df(spark, values)).collect()}
    assert got == {1: ["java", "sql"], 2: ["", "a", "b"], 3: [], 4: [], 5: ["Java", "java "]}
