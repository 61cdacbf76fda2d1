"""Every job with reference SQL returns exactly the rows of that SQL."""

import pytest

from footfall import jobs
from footfall.sql import default_params
from footfall.sql import available, statement
from tests.conftest import duck
from tests.rows import bag

# Jobs that write tables are covered in test_writers; their output is still
# compared here because each run replaces its own target.
NAMES = available()


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, con, name):
    job = getattr(jobs, name)
    got = bag(job(spark, data_dir).collect())
    expected = bag(con.execute(statement(name, **default_params())).fetchall())
    assert got == expected


def test_every_reference_statement_names_a_job():
    assert all(hasattr(jobs, name) for name in NAMES)
