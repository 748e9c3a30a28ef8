"""Each job against its SQL statement, on the smallest tables and on the odd-row tables."""

import pytest

from estatelens import jobs
from estatelens.operators import sql_definitions
from tests.compare import assert_same_rows, duckdb_rows

NAMES = sorted(sql_definitions.ALL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    cols, expected = duckdb_rows(folder, sql_definitions.ALL[name])
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected)
