"""Line splitting, strict integers, salary bands and name ids on small built rows."""

import pytest
from pyspark.sql import functions as F

from jobpulse.functions.hashing import name_id
from jobpulse.functions.salary import salary_band, salary_bounds, salary_midpoint
from jobpulse.functions.text import split_fields, strict_int


def one_col(spark, values, col_type="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {col_type}")


def test_split_keeps_inner_and_drops_trailing_empty_fields(spark):
    rows = one_col(spark, ["a,b,,", ",,,", "", ",a", "a,,b", "a", None])
    got = [r[0] for r in rows.select(split_fields(F.col("v"), ",")).collect()]
    assert got == [["a", "b"], [], [""], ["", "a"], ["a", "", "b"], ["a"], None]


def test_strict_int_rejects_padding_decimals_and_overflow(spark):
    values = ["5", "+5", "-5", " 5", "5 ", "2.0", "若干", "", "2147483647", "2147483648", "007", "１"]
    got = [r[0] for r in one_col(spark, values).select(strict_int(F.col("v"))).collect()]
    assert got == [5, 5, -5, None, None, None, None, None, 2147483647, None, 7, None]


SALARY_CASES = [
    ("0-0", 0, 1),
    ("2999-3000", 2999, 1),
    ("2000-4000", 3000, 2),
    ("4000-6000?", 5000, 3),
    ("9000-7000", 8000, 4),
    ("8000-12000-", 10000, 5),
    ("+10000-20000", 15000, 6),
    ("15000-25000", 20000, 7),
    ("20000-40000", 30000, 8),
    ("2147483647-2147483647", 2147483647, 8),
    ("5000", None, None),
    ("-5000", None, None),
    ("1000-?", None, None),
    ("1-2-3", None, None),
    ("8k-10k", None, None),
    ("1000 - 2000", None, None),
    ("1000-2000??", None, None),
    ("1-9999999999", None, None),
    ("１０００-２０００", None, None),
    ("面议", None, None),
    ("", None, None),
]


@pytest.mark.parametrize("text,mid,band", SALARY_CASES)
def test_salary_midpoint_and_band(spark, text, mid, band):
    df = one_col(spark, [text])
    lo, hi = salary_bounds(F.col("v"))
    m = salary_midpoint(lo, hi)
    got = df.select(m.alias("m"), salary_band(m).alias("b")).first()
    assert (got["m"], got["b"]) == (mid, band)


def test_name_ids_match_known_values(spark):
    known = {
        "mysql": -9096232754884560930,
        "java": -7784712059813151204,
        "sql": -6026813875032476846,
        "linux": -2159857214311285554,
        "web": 2695305337569098618,
    }
    rows = one_col(spark, list(known)).select("v", name_id(F.col("v")).alias("id")).collect()
    assert {r["v"]: r["id"] for r in rows} == known


def test_name_id_matches_python_md5(spark):
    import hashlib

    names = ["", "Java ", "运维", "a;b", "x" * 500]
    rows = one_col(spark, names).select("v", name_id(F.col("v")).alias("id")).collect()
    for r in rows:
        digest = bytearray(hashlib.md5(r["v"].encode("utf-8")).digest())
        digest[6] = (digest[6] & 0x0F) | 0x30
        assert r["id"] == int.from_bytes(digest[:8], "big", signed=True)
