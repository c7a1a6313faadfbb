"""Every job with expected-result SQL returns exactly the SQL's rows."""

import pytest

from chatkeep import entrypoints
from chatkeep.oracles import ORACLE_FILES, oracle_sql

from .compare import duckdb_rows, spark_rows
from .conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLE_FILES))
def test_matches_oracle(spark, name, scale):
    folder = data_dir(scale)
    job = getattr(entrypoints, name)
    cols, got = spark_rows(job(spark, folder))
    want = duckdb_rows(oracle_sql(name), folder, cols)
    assert len(got) == len(want), f"{name}: {len(got)} rows, oracle {len(want)}"
    assert got == want
