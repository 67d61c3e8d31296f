"""Queries that SQL can state, against the same SQL run by DuckDB over the stored tables."""

import glob
import os

import duckdb
import pytest

from fleetlens import jobs
from fleetlens.oracles import ORACLE_SQL
from tests.compare import assert_same_rows


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    res = _duck(root).execute(ORACLE_SQL[name])
    cols = [d[0] for d in res.description]
    want = [dict(zip(cols, r)) for r in res.fetchall()]
    got = [r.asDict() for r in getattr(jobs, name)(spark, root).collect()]
    assert_same_rows(got, want, cols)
