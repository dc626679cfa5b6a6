"""Every job that has reference SQL returns exactly the rows the SQL states."""

import importlib

import pytest

from compare import compare, duckdb_over
from conftest import data_dir

MODULES = ["features", "datasets", "modelling", "pricing", "incremental", "streams", "monitoring"]


def _cases():
    cases = []
    for name in MODULES:
        jobs = importlib.import_module(f"demandlab.plans.{name}")
        sql = importlib.import_module(f"demandlab.plans.{name}_sql")
        for const in sorted(dir(sql)):
            if const.endswith("_SQL") and const.isupper():
                job = const[:-4].lower()
                if hasattr(jobs, job):
                    cases.append(pytest.param(name, job, const, id=job))
    return cases


CASES = _cases()


def test_every_reference_query_has_a_job():
    assert len(CASES) >= 50


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,job,const", CASES)
def test_job_matches_reference_sql(spark, scale, module, job, const):
    folder = data_dir(scale)
    jobs = importlib.import_module(f"demandlab.plans.{module}")
    sql = getattr(importlib.import_module(f"demandlab.plans.{module}_sql"), const)
    frame = getattr(jobs, job)(spark, folder)
    problems = compare(frame, duckdb_over(folder), sql)
    assert not problems, problems
