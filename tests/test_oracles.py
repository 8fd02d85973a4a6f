"""Every job with a DuckDB statement returns exactly that statement's rows."""

import pytest

from tarmac.plans import jobs
from tarmac.plans.oracles import ORACLES
from tests.frames import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    actual = getattr(jobs, name)(spark, data_dir)
    expected_sql = ORACLES[name]
    con = duck(data_dir)
    assert_same_rows(rows_of_spark(actual), rows_of_duck(con, expected_sql))
