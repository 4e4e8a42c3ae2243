"""Jobs that publish tables or files write what they return."""

import json
from glob import glob

import pytest

from jobpulse.plans import demand_jobs, skill_jobs
from jobpulse.sources import graph_files


def rows(df, *columns):
    return sorted(df.select(*columns or df.columns).collect(), key=repr)


def json_line(folder):
    return [json.loads(line) for path in glob(f"{folder}/part-*") for line in open(path)][0]


@pytest.mark.parametrize("job", [demand_jobs.posting_rejects_job, demand_jobs.demand_counters_backfill_job, demand_jobs.city_counter_names_job])
def test_tables(spark, sf0001, scratch_dir, job):
    got = job(spark, sf0001, out_dir=f"{scratch_dir}/table")
    assert got.count() > 0
    assert rows(spark.read.parquet(f"{scratch_dir}/table"), *got.columns) == rows(got)


def test_skill_graph_files(spark, sf0001, scratch_dir):
    graph = skill_jobs.skill_graph_build_export_job(spark, sf0001, out_dir=scratch_dir)
    assert rows(graph_files.read_edge_csv(spark, f"{scratch_dir}/edges")) == rows(graph, "src", "dst", "weight")
    assert graph_files.read_vertex_csv(spark, f"{scratch_dir}/vertices").count() == skill_jobs.endpoint_vertices(graph).count()
    assert json_line(f"{scratch_dir}/pairs") == skill_jobs.skill_pair_total_job(spark, sf0001).first().asDict()


def test_skill_vertex_file(spark, sf0001, scratch_dir):
    vertices = skill_jobs.skill_vertex_export_job(spark, sf0001, out_dir=scratch_dir)
    assert rows(graph_files.read_vertex_csv(spark, f"{scratch_dir}/vertices"), "id", "degree") == rows(vertices, "id", "degree")


def test_one_vertex_and_edge_file_for_each_threshold(spark, sf0001, scratch_dir):
    sweep = skill_jobs.skill_graph_weight_sweep_job(spark, sf0001, [0, 1], out_dir=scratch_dir)
    for threshold in (0, 1):
        cut = sweep.where(sweep.threshold == threshold)
        for name, want in (("edges", cut.count()), ("vertices", skill_jobs.endpoint_vertices(cut).count())):
            folder = f"{scratch_dir}/{name}/threshold={threshold}"
            assert len(glob(f"{folder}/part-*")) == 1
            assert spark.read.csv(folder, header=True, escape='"', multiLine=True).count() == want > 0
