"""Check that each query with reference SQL returns exactly the same result as that SQL in DuckDB."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from subsight.operators.core.scan import HOT_KEY_SETTING
from subsight.plans.catalog import discover_queries
from tests.helpers import assert_same_rows, run_reference_sql, get_physical_plan

# Sketches and models have no exact result, and campaign-level Markov chains are too large for the
# reference SQL. These queries are tested separately.
QUERIES_WITHOUT_SQL = {
    "campaign_level_attribution",
    "approx_source_reach",
    "approx_touch_age_quantiles",
    "churn_propensity",
    "cross_sell_propensity",
    "path_conversion_model",
}
QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name not in QUERIES_WITHOUT_SQL
}

# The edge-case dataset runs with hot-key splitting, in a time zone with midnight DST transitions.
SETTINGS = {
    "sample": {},
    "awkward": {
        HOT_KEY_SETTING: "30",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        "spark.sql.session.timeZone": "America/Santiago",
    },
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir):
    return {"sample": str(data_root / "sf0.01"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since each uses only one core on small tables.

    Each future returns the result and the physical plans of the query and all intermediate writes.
    """
    thread_state = threading.local()
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, location):
        thread_state.plans.append(get_physical_plan(writer._df))
        original_write(writer, location)

    def run_query(data, name):
        thread_state.plans = []
        session = spark.newSession()
        for key, value in SETTINGS[data].items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, folders[data])
        return result_df.toArrow(), "".join(
            [*thread_state.plans, get_physical_plan(result_df)]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        pool = ThreadPoolExecutor(max_workers=5)
        yield {
            (case["data"], case["name"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", SETTINGS)
def test_query_matches_reference_sql(results, folders, data, name):
    actual, plan = results[data, name].result()
    expected = run_reference_sql(folders[data], name)
    assert actual.num_rows > 0
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
