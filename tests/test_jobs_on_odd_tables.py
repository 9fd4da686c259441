"""Every job runs on the small tables with nulls, repeated rows and repeated keys."""

import inspect

import pytest

from dugout import jobs
from tests.conftest import data_dir

JOBS = sorted(
    name
    for name, f in vars(jobs).items()
    if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(f).parameters)[:2] == ["spark", "root"]
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, name):
    df = getattr(jobs, name)(spark, f"{data_dir()}/odd")
    assert df.count() >= 0 and df.columns
