"""Run every catalog query on sample, edge-case and empty datasets.

Queries with DuckDB reference SQL must match its output. The rest are smoke-tested; their results are checked elsewhere.
"""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tagtide.plans.catalog import all_queries
from tests.awkward import write_awkward_dataset
from tests.support import (
    assert_same_rows,
    connect,
    physical_plan,
    sample_dir,
    write_dataset,
)

QUERIES = all_queries()
DATA_SETS = {
    "awkward": write_awkward_dataset,
    "empty": write_dataset,
    "sample": lambda _: sample_dir("sf0.001"),
}


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module", params=DATA_SETS)
def data_dir(request, tmp_path_factory):
    return DATA_SETS[request.param](tmp_path_factory.mktemp(request.param))


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Yield a future per selected query. They run concurrently because each leaves most cores idle on small data."""

    def run_query(name):
        result = QUERIES[name](spark.newSession(), data_dir)
        return physical_plan(result), result.toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, data_dir, outcomes, request):
    plan, result = outcomes[name].result()
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    if reference_sql := get_reference_sql(name):
        assert_same_rows(result, connect(data_dir), reference_sql)
    if request.node.callspec.params["data_dir"] == "awkward":
        assert result.num_rows
