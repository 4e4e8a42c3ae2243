"""The demand counters stream equals the batch counters across splits and restarts."""

import datetime
import os

from jobpulse.operators import demand as D
from jobpulse.operators.postings import parse_postings, with_salary
from jobpulse.streaming import demand_stream as S


def line(headcount, classes, title, city, salary, education):
    fields = ["x"] * 20
    fields[3], fields[5], fields[9], fields[12], fields[15], fields[17] = headcount, classes, title, city, salary, education
    return ",".join(fields)


def feed_rows():
    ts = datetime.datetime(2026, 3, 2, 12, 0, 0)
    rows = []
    texts = [
        line("3", "dev/ops", "engineer", "320100", "8000-12000", "本科"),
        line("2", "dev", " ", "320100", "negotiable", "学历不限"),
        line("1", "ops/ops/", "engineer", "110100", "2000-4000?", "不限"),
        line("若干", "dev", "t", "110100", "1-2", "本科"),
        ",".join(["x"] * 19),
        line("5", "", "", "", "", ""),
    ]
    for f in range(6):
        for i, t in enumerate(texts):
            rows.append((f"{1772000000000 + f}-n{f}.csv", i + 1, ts, t))
    rows.append(rows[0])  # an exact copy of a row, as when a file is listed twice
    return rows


def write_files(spark, rows, folder, files):
    df = spark.createDataFrame(rows, S.FEED_SCHEMA)
    df.repartition(files, "file_name").write.mode("append").parquet(folder)


def batch_counters(spark, rows):
    lines = spark.createDataFrame(rows, S.FEED_SCHEMA).select("file_name", "line_no", "value")
    return D.demand_counters(with_salary(parse_postings(lines)))


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_stream_with_restart_equals_batch(spark, scratch_dir):
    rows = feed_rows()
    feed, store, ckpt = (os.path.join(scratch_dir, n) for n in ("feed", "store", "ckpt"))
    quarantine = os.path.join(scratch_dir, "quarantine")
    half = len(rows) // 2
    for part in (rows[:half], rows[half:]):
        write_files(spark, part, feed, 3)
        queries = S.run_demand_pipeline(
            spark, feed, store, ckpt, quarantine_dir=quarantine, max_files_per_trigger=1, trigger={"availableNow": True}
        )
        S.run_until_caught_up(queries)
    got = as_set(S.read_all_counters(spark, store))
    assert got == as_set(batch_counters(spark, rows))
    rejects = spark.read.parquet(quarantine)
    assert rejects.count() == 6 and {r["reason"] for r in rejects.collect()} == {"headcount"}


def test_replayed_batch_leaves_totals_unchanged(spark, scratch_dir):
    rows = feed_rows()
    feed, store, ckpt = (os.path.join(scratch_dir, n) for n in ("feed", "store", "ckpt"))
    write_files(spark, rows, feed, 2)
    S.run_until_caught_up(S.run_demand_pipeline(spark, feed, store, ckpt, trigger={"availableNow": True}))
    before = as_set(S.read_all_counters(spark, store))
    # forget the last committed batch so the restart replays it
    commits = os.path.join(ckpt, "counters", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    S.run_until_caught_up(S.run_demand_pipeline(spark, feed, store, ckpt, trigger={"availableNow": True}))
    assert as_set(S.read_all_counters(spark, store)) == before
