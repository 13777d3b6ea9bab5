"""Every job with a reference SQL file must return the same rows in Spark."""


import pytest

from carryover.plans import reference_sql
from tests.compare import assert_same

# job name -> module that defines it
JOBS = {}


def _register():
    from carryover.plans import registry

    JOBS.update(registry.JOBS)


_register()


@pytest.mark.parametrize("name", reference_sql.available())
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    job = JOBS[name]
    assert_same(job(spark, base), base, reference_sql.load(name))
