"""Round trips of graph exports, GEXF folders and published model files."""

import glob
import os

import numpy as np
import pytest

from jobpulse.operators.clustering import centres_frame
from jobpulse.operators.features import clean_counts
from jobpulse.sources import count_files as CF
from jobpulse.sources import graph_files as GF
from jobpulse.sources import model_files as MF


def read_bytes(folder):
    return b"".join(open(f, "rb").read() for f in sorted(glob.glob(os.path.join(folder, "part-*"))))


def test_vertex_csv_has_crlf_quoting_and_one_header(spark, scratch_dir):
    names = [(i, f"name {i}") for i in range(50)] + [(100, 'c "q", d'), (101, "line\nbreak"), (102, "")]
    v = spark.createDataFrame([(i, n, n, i % 3) for i, n in names], "id long, label string, name string, degree long")
    out = os.path.join(scratch_dir, "vertices")
    GF.export_vertices(v.repartition(4), out)
    raw = read_bytes(out)
    assert raw.startswith(b"id,label,name,degree\r\n")
    assert raw.count(b"id,label,name,degree") == 1
    assert b'"c ""q"", d"' in raw
    back = {r["id"]: (r["name"], r["degree"]) for r in GF.read_vertex_csv(spark, out).collect()}
    assert back[100] == ('c "q", d', 1) and back[101] == ("line\nbreak", 2) and len(back) == 53


def test_edge_csv_round_trip(spark, scratch_dir):
    e = spark.createDataFrame([(1, 2, 5), (-3, 4, 7)], "src long, dst long, weight long")
    out = os.path.join(scratch_dir, "edges")
    GF.export_edges(e, out)
    assert read_bytes(out).startswith(b"Source,Target,weight,label\r\n")
    assert sorted(tuple(r) for r in GF.read_edge_csv(spark, out).collect()) == [(-3, 4, 7), (1, 2, 5)]


def test_gexf_folder_round_trip(spark, scratch_dir):
    v = spark.createDataFrame([(1, "a<b&c", 2), (2, 'q "x"', 1), (3, " 运维 ", 1)], "id long, name string, degree long")
    e = spark.createDataFrame([(1, 2, 5), (1, 3, 7)], "src long, dst long, weight long")
    out = os.path.join(scratch_dir, "g")
    GF.write_gexf(v, e, out, parts=2)
    rv, re_ = GF.read_gexf(spark, out)
    assert sorted(tuple(r) for r in rv.collect()) == [(1, "a<b&c", 2), (2, 'q "x"', 1), (3, " 运维 ", 1)]
    assert sorted(tuple(r) for r in re_.collect()) == [(1, 2, 5), (1, 3, 7)]


def test_centres_and_assignments_keep_every_digit(spark, scratch_dir):
    centres = np.array([[0.1 + 0.2, 1e-17, 123456789.123456789], [1.0 / 3.0, 2.0 / 3.0, 5e300]])
    MF.write_centres(centres_frame(spark, centres), os.path.join(scratch_dir, "c"))
    back = MF.read_centres(spark, os.path.join(scratch_dir, "c")).orderBy("cluster").collect()
    assert [r["cluster"] for r in back] == [0, 1]
    assert np.array_equal(np.array([r["center"] for r in back]), centres)
    assigned = spark.createDataFrame(
        [(5000000603218, 1, [0.1 + 0.2, 1.0 / 3.0]), (-7, 0, [7.0, 1e-300])], "job_id long, cluster int, features array<double>"
    )
    MF.write_assignments(assigned, os.path.join(scratch_dir, "a"))
    got = sorted(tuple((r[0], r[1], tuple(r[2]))) for r in MF.read_assignments(spark, os.path.join(scratch_dir, "a")).collect())
    assert got == [(-7, 0, (7.0, 1e-300)), (5000000603218, 1, (0.1 + 0.2, 1.0 / 3.0))]


def test_feature_matrix_csv_round_trip_without_bom(spark, scratch_dir):
    feats = spark.createDataFrame([(1, "工程师, senior", [250.0, 750.0, 0.0])], "job_id long, job_name string, features array<double>")
    out = os.path.join(scratch_dir, "f")
    MF.write_feature_matrix(feats, out, 3)
    assert not read_bytes(out).startswith(b"\xef\xbb\xbf")
    back = MF.read_feature_matrix(spark, out, 3).first()
    assert (back["job_id"], back["job_name"], back["features"]) == (1, "工程师, senior", [250.0, 750.0, 0.0])


def test_cost_curve_csv_has_header_and_no_extra_lines(spark, scratch_dir):
    curve = spark.createDataFrame([(2, 5.0), (1, 9.5)], "k int, cost double")
    out = os.path.join(scratch_dir, "curve")
    MF.write_cost_curve(curve, out)
    text = read_bytes(out).decode("utf-8").splitlines()
    assert text == ["k,cost", "1,9.5", "2,5.0"]


def test_gexf_cuts_read_back_equal_the_weight_sweep(spark, sf0001):
    from jobpulse.plans import skill_jobs

    thresholds = [0, 2, 5]
    got = skill_jobs.skill_graph_gexf_read_job(spark, sf0001, thresholds)
    want = skill_jobs.skill_graph_weight_sweep_job(spark, sf0001, thresholds)
    assert got.columns == want.columns
    rows = {tuple(r) for r in got.collect()}
    assert rows == {tuple(r) for r in want.collect()} and rows
    assert got.count() == want.count()


def test_files_of_many_parts_lose_no_row(spark, scratch_dir):
    from jobpulse.sources import graph_files, model_files

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = spark.range(0, 5000)
        graph_files.export_vertices(ids.selectExpr("id", "concat('n', id) label", "concat('n', id) name", "id % 7 degree"), f"{scratch_dir}/vertices")
        graph_files.export_edges(ids.selectExpr("id src", "id + 1 dst", "id % 9 weight"), f"{scratch_dir}/edges")
        model_files.write_feature_matrix(ids.selectExpr("id job_id", "'x' job_name", "array(double(id), 0.5) features"), f"{scratch_dir}/matrix", 2)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for folder, read in (
        ("vertices", graph_files.read_vertex_csv(spark, f"{scratch_dir}/vertices")),
        ("edges", graph_files.read_edge_csv(spark, f"{scratch_dir}/edges")),
        ("matrix", model_files.read_feature_matrix(spark, f"{scratch_dir}/matrix", 2)),
    ):
        assert len([f for f in os.listdir(f"{scratch_dir}/{folder}") if f.startswith("part-")]) >= 8
        assert sorted(r[0] for r in read.collect()) == list(range(5000))


def test_count_matrix_finds_each_skill_by_its_header(spark, scratch_dir):
    terms = ["go", "Go", 'a "b", c', "运维", " sql\n", ""]
    rows = [(1, 'x, "y" \\', ["1", " 2", None, "", "5\r\n", "运"]), (2, None, ["0"] * 6), (3, "", [None] * 6), (4, "job_id", ["7", "8", "9", "1", "2", "3"])]
    matrix = spark.createDataFrame(rows, "job_id long, job_name string, counts array<string>")
    out = os.path.join(scratch_dir, "counts")
    CF.write_count_matrix(matrix.repartition(3), terms, out)
    with open(os.path.join(out, "other.csv"), "w", encoding="utf-8", newline="") as file:
        file.write('\ufeffjob_id,job_name,"",运维," sql\n",Go,go,"a ""b"", c"\n9,n,6,4,5,2,1,3\n')
    back = CF.read_count_matrix(spark, out, terms)
    assert sorted((tuple(r) for r in back.collect()), key=str) == sorted([*rows, (9, "n", list("123456"))], key=str)
    assert {r["job_id"] for r in clean_counts(back).collect()} == {2, 4, 9}


@pytest.mark.parametrize("header,fault", [("go", "missing \\['sql'\\]"), ("go,sql,SQL", "unknown \\['SQL'\\]"), ("go,sql,go", "repeated \\['go'\\]")])
def test_count_matrix_refuses_wrong_headers(spark, scratch_dir, header, fault):
    with open(os.path.join(scratch_dir, "counts.csv"), "w") as file:
        file.write(f"job_id,job_name,{header}\n1,n,1,2,3\n")
    with pytest.raises(CF.WrongHeader, match=fault):
        CF.read_count_matrix(spark, scratch_dir, ["go", "sql"])


def test_graph_csv_has_declared_schemas(spark, scratch_dir):
    vertices = [(1, 'a "b", c\nd'), (2, ""), (3, None), (None, "\\")]
    paths = [os.path.join(scratch_dir, name) for name in ("vertices", "edges")]
    GF.write_rows_csv(spark.createDataFrame(vertices, "id long, name string"), paths[0])
    GF.write_rows_csv(spark.createDataFrame([(1, 2, "x"), (1, 2, "x")], "src long, dst long, attr string"), paths[1])
    read = GF.read_graph_csv(spark, *paths)
    assert sorted((tuple(r) for r in read[0].collect()), key=str) == sorted(vertices, key=str)
    assert [tuple(r) for r in read[1].collect()] == [(1, 2, "x")] * 2
