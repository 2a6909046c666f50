"""Check that every catalog query with reference SQL matches the DuckDB result for that SQL.

No query, with or without reference SQL, may use a Cartesian product, nested loop join or Python UDF.
"""

import re
from inspect import getmodule

import pytest

from logloom.plans.catalog import build_query_catalog
from tests.comparison import assert_matches_sql, get_executed_plan

QUERIES = build_query_catalog()
REFERENCE_SQL = {
    name: getattr(getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
SLOW_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow"
)


@pytest.mark.parametrize("name", [name for name in QUERIES if REFERENCE_SQL[name]])
def test_query_matches_sql(spark, any_dir, name):
    result = QUERIES[name](spark, any_dir)
    assert_matches_sql(result, REFERENCE_SQL[name], any_dir)
    assert not SLOW_OPERATOR_PATTERN.search(get_executed_plan(result))


@pytest.mark.parametrize("name", [name for name in QUERIES if not REFERENCE_SQL[name]])
def test_query_without_sql_has_a_scalable_plan(spark, awkward_dir, name):
    assert not SLOW_OPERATOR_PATTERN.search(
        get_executed_plan(QUERIES[name](spark, awkward_dir))
    )
