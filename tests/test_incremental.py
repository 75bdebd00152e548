"""Incremental fact refresh equals a full rebuild and leaves other months untouched."""

import hashlib
import os

from pyspark.sql import functions as F

from facetwork.plans.incremental import refresh_fact
from facetwork.plans.star import FACT_COLUMNS
from facetwork.plans.warehouse import RawInputs, Warehouse, write_fact

SALT = "test-salt"


def _digests(root):
    out = {}
    for dirpath, _, files in os.walk(root):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(dirpath, f)
                with open(p, "rb") as fh:
                    out[p] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_refresh_equals_full_rebuild(spark, sf001, scratch):
    inp = RawInputs.read(spark, sf001)
    ev = inp.raw_events
    runs = [r[0] for r in ev.select("_run_id").distinct().orderBy(F.desc("_run_id")).limit(3).collect()]
    is_new = F.col("_run_id").isin(*runs)
    before = RawInputs(ev.filter(~is_new), inp.raw_ip_locations, inp.raw_products, inp.store_currency, inp.exchange_rates)
    table = f"{scratch}/fact"
    write_fact(Warehouse(before, SALT).fact_sales_order_detail, table)
    local = table.replace("file:", "")
    old = _digests(local)
    refresh_fact(inp, SALT, ev.filter(is_new), table, f"{scratch}/work")
    stored = spark.read.parquet(table)
    got = sorted(tuple(r) for r in stored.select(*FACT_COLUMNS).collect())
    want = sorted(tuple(r) for r in Warehouse(inp, SALT).fact_sales_order_detail.collect())
    assert got == want
    new = _digests(local)
    touched = {os.path.dirname(p) for p in set(old) ^ set(new)} | {
        os.path.dirname(p) for p in old if p in new and old[p] != new[p]}
    untouched = {os.path.dirname(p) for p in old} - touched
    assert untouched, "some month partitions must stay as they were"
    for p in old:
        if os.path.dirname(p) in untouched:
            assert new.get(p) == old[p]


def test_month_emptied_by_a_late_duplicate(spark, scratch):
    """An order moves to an earlier month when an earlier copy lands late (made-up rows)."""
    from decimal import Decimal

    from tests.helpers import inputs, raw_event

    def ev(eid, ts, run):
        doc = {"_id": eid, "cart_products": [{"product_id": 1, "amount": 1, "price": "10.00", "currency": "$"}]}
        return raw_event(event_id=eid, collection="checkout_success", time_stamp=str(ts), ip="8.8.8.8",
                         device_id="d", store_id="1", current_url="https://us.shop.example/x", order_id="7",
                         payload_doc=doc, _run_id=run)
    late = ev("b", 1585699200, "run_2")            # 2020-04-01, lands in the newer run
    first = ev("a", 1588291200, "run_1")           # 2020-05-01
    inp = inputs(spark, [first, late], [], [], [("us.shop.example", "USD", "US")],
                 [("USD", "US Dollar", "$", Decimal("1"))])
    ev_all = inp.raw_events
    before = RawInputs(ev_all.filter("_run_id = 'run_1'"), inp.raw_ip_locations, inp.raw_products,
                       inp.store_currency, inp.exchange_rates)
    table = f"{scratch}/fact"
    write_fact(Warehouse(before, SALT).fact_sales_order_detail, table)
    months = refresh_fact(inp, SALT, ev_all.filter("_run_id = 'run_2'"), table, f"{scratch}/work")
    assert months == ["2020-04", "2020-05"]
    assert [r.order_month for r in spark.read.parquet(table).collect()] == ["2020-04"]


def test_late_ip_lookup_relocates_stored_orders(spark, sf001, scratch):
    inp = RawInputs.read(spark, sf001)
    located = inp.raw_events.filter("collection = 'checkout_success'").select("ip").distinct()
    late = inp.raw_ip_locations.join(located, "ip", "left_semi").select(*inp.raw_ip_locations.columns)
    before = RawInputs(inp.raw_events, inp.raw_ip_locations.join(located, "ip", "left_anti").select(*inp.raw_ip_locations.columns),
                       inp.raw_products, inp.store_currency, inp.exchange_rates)
    table = f"{scratch}/fact"
    write_fact(Warehouse(before, SALT).fact_sales_order_detail, table)
    rows = lambda df: sorted(map(tuple, df.select(*FACT_COLUMNS).collect()))
    want = rows(Warehouse(inp, SALT).fact_sales_order_detail)
    assert rows(spark.read.parquet(table)) != want
    refresh_fact(inp, SALT, inp.raw_events.limit(0), table, f"{scratch}/work", late)
    assert rows(spark.read.parquet(table)) == want


def test_refresh_job_equals_full_rebuild(spark, sf001):
    from facetwork import jobs
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(jobs.refresh_sales_incremental(spark, sf001)) == rows(jobs.fact_sales_order_detail(spark, sf001))
