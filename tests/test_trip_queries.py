"""Every trips query against an independent DuckDB statement of its result,
on a regular table folder and on one with nulls, repeated rows and keys."""

import pytest

from tripledger import jobs
from tripledger.operators import sql as operator_sql
from tripledger.plans import sql as plan_sql
from tripledger.sources import sql as source_sql
from tests.compare import assert_same, duckdb_result

CASES = (
    [(n, operator_sql) for n in operator_sql.names()]
    + [(n, plan_sql) for n in plan_sql.names()]
    + [(n, source_sql) for n in source_sql.names()]
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sqlmod", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, folder, name, sqlmod):
    data_dir = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir)
    assert_same(got, duckdb_result(data_dir, sqlmod.statement(name)))
