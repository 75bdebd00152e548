"""Physical plan shapes that matter at scale."""

from facetwork import jobs
from facetwork.operators import geo
from facetwork.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_to_mart_runs_no_python(spark, sf001):
    plan = _plan(jobs.mart_sales(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "MapInArrow"):
        assert python_node not in plan


def test_range_lookup_joins_nothing_and_shuffles_once(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/raw_events.parquet")
    ips = geo.classify_ips(geo.ip_event_counts(ev))
    plan = _plan(geo.locate_addresses(ips, read_table(spark, sf001, "ip_ranges")))
    assert "Join" not in plan and "CartesianProduct" not in plan and "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_checkout_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.stg_checkout_orders(spark, sf001))
    assert "PushedFilters: [IsNotNull(collection), IsNotNull(order_id), EqualTo(collection,checkout_success)]" in plan
    assert "_run_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_one_per_key_is_partially_aggregated(spark, sf001):
    plan = _plan(jobs.stg_ip_locations(spark, sf001))
    assert "partial_min_by" in plan
