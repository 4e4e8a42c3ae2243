"""Every job with reference SQL returns the same rows as that SQL run by DuckDB.

Each plans module keeps, beside its job ``name_job``, a constant ``NAME_SQL``
stating what the job returns; both are run over the sf0.01 tables and over the
small table copy with nulls, repeated rows and repeated keys.
"""

import os

import pytest

from compare import assert_same_rows, duckdb_over
from jobpulse.plans import cluster_jobs, demand_jobs, market_jobs, member_jobs, skill_jobs
from table_folders import data_root

MODULES = [demand_jobs, skill_jobs, member_jobs, cluster_jobs, market_jobs]


def pairs():
    out = []
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[: -len("_SQL")].lower() + "_job", None)
                if job is not None:
                    out.append(pytest.param(job, getattr(module, attr), id=job.__name__))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", pairs())
def test_job_equals_reference_sql(spark, scale, job, sql):
    tables = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql)


def test_every_reference_sql_has_a_job():
    names = {p.id for p in pairs()}
    consts = [a for m in MODULES for a in dir(m) if a.endswith("_SQL") and not a.startswith("_")]
    assert len(names) == len(consts)
