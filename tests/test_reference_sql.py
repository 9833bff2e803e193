"""Every job whose result SQL can state gives the rows of that SQL, run by DuckDB over the same tables."""

from pathlib import Path

import pytest

import larkspur.plans
from larkspur.plans import deliveries, loads, people, publishing, registrations
from tests.reference import compare

SQL = {path.stem: path for path in Path(larkspur.plans.__file__).with_name("sql").glob("*.sql")}
RENAMED = {"parse_date_multi": people.parse_date_multi_form}


def _job(name):
    jobs = (getattr(m, name, None) for m in (deliveries, loads, people, publishing, registrations))
    return RENAMED.get(name) or next(job for job in jobs if job and job.__module__.startswith("larkspur.plans."))


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_gives_the_rows_of_its_sql(spark, data_root, name):
    ok, message = compare(_job(name)(spark, f"{data_root}/sf0.01"), SQL[name].read_text(), f"{data_root}/sf0.01")
    assert ok, message
