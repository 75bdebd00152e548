"""Customer behaviour jobs on small made-up tables, and against plain Python readings of the sample tables."""

import datetime as dt
import hashlib
import json
from collections import defaultdict
from decimal import Decimal

import pandas as pd

from facetwork import jobs
from facetwork.plans import behaviour
from tests.helpers import raw_event, raw_events_df

SALT = "test-salt"


def _hash(x):
    return hashlib.sha256((SALT + x).encode()).hexdigest()


def _event(i, device, at, collection="view", user="", **payload):
    return raw_event(event_id=f"e{i}", device_id=device, time_stamp=str(at), collection=collection, user_id_db=user, payload_doc=payload)


def test_visits_split_only_after_the_idle_limit(spark):
    rows = [_event(1, " d1 ", 1000, "view_product_detail"), _event(2, "d1", 2800, "add_to_cart_action"), _event(3, "d1", 4601),
            _event(3, "d1", 4601), _event(4, "-", 1000), _event(5, "d2", "junk"), _event(6, "d2", 5, "checkout_success")]
    got = {(r.device_hash, r.started_at.timestamp(), r.ended_at.timestamp(), r.events, r.viewed, r.added_to_cart, r.checked_out, r.ordered)
           for r in behaviour.build_visits(raw_events_df(spark, rows), SALT).collect()}
    assert got == {(_hash("device:d1"), 1000, 2800, 2, True, True, False, False), (_hash("device:d1"), 4601, 4601, 1, False, False, False, False),
                   (_hash("device:d2"), 5, 5, 1, False, False, False, True)}


def test_last_touch_before_the_order_is_credited(spark):
    touch = lambda i, d, at, s, m=None: _event(i, d, at, utm_source=s, utm_medium=m)
    rows = [touch(1, "d", 10, " ads "), touch(2, "d", 20, "mail", "news"), touch(3, "d", 20, "mail2"), touch(4, "d", 31, "late"),
            touch(5, "d", 25, False), touch(6, "d", 25, " "), *[_event(i, d, at, "checkout_success") for i, d, at in ((7, "d", 30), (8, "x", 30), (9, "d", 15))]]
    at = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc)
    orders = spark.createDataFrame([("o1", "e7", at(30)), ("o2", "e8", at(30)), ("o3", "e9", at(15)), ("o4", "e7", None)],
                                   "order_id string, source_event_id string, order_time timestamp")
    got = {r.order_id: (r.utm_source, r.utm_medium) for r in behaviour.credited_touches(raw_events_df(spark, rows), orders).collect()}
    assert got == {"o1": ("mail2", None), "o2": (None, None), "o3": ("ads", None), "o4": (None, None)}


def test_marketing_totals_equal_the_fact(spark, sf0001):
    rows = jobs.marketing_revenue(spark, sf0001).collect()
    wh = jobs.warehouse(spark, sf0001)
    kpi = wh.fact_sales_order_detail.selectExpr("count(*) n", "sum(line_amount_usd) usd").first()
    assert sum(r.orders for r in rows) == wh.stg_checkout_orders.count()
    assert (sum(r.lines for r in rows), sum(r.revenue_usd for r in rows)) == (kpi.n, kpi.usd)


def test_customers_are_linked_over_chains(spark):
    rows = [_event(1, "d1", 1, user="u1"), _event(2, "d2", 1, user=" u1"), _event(3, "d2", 1, user="u2"), _event(4, "d3", 1), _event(5, "-", 1, user="u3")]
    got = {r.identifier_hash: (r.kind, r.customer_hash, r.devices, r.users) for r in behaviour.resolve_customers(raw_events_df(spark, rows), SALT).collect()}
    linked = [_hash(x) for x in ("device:d1", "device:d2", "user:u1", "user:u2")]
    want = {h: ("device" if i < 2 else "user", min(linked), 2, 2) for i, h in enumerate(linked)}
    want |= {_hash("device:d3"): ("device", _hash("device:d3"), 1, 0), _hash("user:u3"): ("user", _hash("user:u3"), 0, 1)}
    assert got == want


def test_shared_events_hold_no_person(spark):
    rows = [_event(1, "d", 1, user="u", a={"ip": "1.2.3.4", "keep": [{"device_id": 5, "x": 1.50}]}, ip="9.9.9.9"),
            {**_event(2, "d", 1), "payload": '{"a":1,"a":2}'}, {**_event(3, "d", 1), "payload": "[1]"},
            {**_event(4, "d", 1), "payload": '{"a":NaN}'}, {**_event(5, "d", 1), "payload": '{"a":1e999,"ip":1,"b":0.1234567890123456789,"c":"\\ud800"}'}]
    got = {r.event_id: r for r in behaviour.share_events(raw_events_df(spark, rows + rows), SALT).collect()}
    assert len(got) == 5 and json.loads(got["e1"].payload) == {"a": {"keep": [{"x": 1.5}]}}
    assert got["e1"].customer_id_hash == _hash("user:u") and got["e2"].customer_id_hash == _hash("device:d")
    assert got["e2"].payload is None and got["e3"].payload is None and got["e4"].payload is None
    assert got["e5"].payload == '{"a":1e999,"b":0.1234567890123456789,"c":"\\ud800"}'


def test_lines_take_the_latest_rate_by_their_day(spark, sf001):
    rates = defaultdict(dict)
    for r in pd.read_parquet(f"{sf001}/daily_exchange_rates.parquet").itertuples():
        best = rates[r.currency_code.strip().upper()]
        best[r.rate_date] = max(best.get(r.rate_date, (r.published_at, r.usd_per_unit)), (r.published_at, r.usd_per_unit))
    rows = jobs.sales_at_daily_rates(spark, sf001).collect()
    assert len(rows) == jobs.stg_order_lines(spark, sf001).count() and sum(r.rate_date is not None for r in rows) > 0
    for r in rows:
        days = [d for d in rates.get(r.currency_code, ()) if r.order_date and d <= r.order_date]
        rate = rates[r.currency_code][max(days)][1] if days else None
        assert (r.rate_date, r.usd_per_unit) == (max(days) if days else None, rate)
        if rate is not None and r.line_amount_local is not None:
            assert abs(r.line_amount_usd - r.line_amount_local * rate) <= Decimal("0.005")
        else:
            assert r.line_amount_usd is None


def test_recommendations_earn_only_later_sales_on_the_device(spark):
    rows = [_event(1, "d", 10, recommendation_product_id=5), _event(1, "d", 10, recommendation_product_id=5),
            _event(2, "d", "junk", recommendation_product_id=" 5 "), _event(3, "x", 99, recommendation_product_id="5"),
            _event(4, "x", 1, recommendation_product_id=""), _event(5, "y", 1, recommendation_product_id=True),
            _event(6, "d", 20, "checkout_success"), _event(7, "x", 20, "checkout_success"), _event(8, "x", 5, recommendation_product_id="6")]
    at = dt.datetime.fromtimestamp(20, dt.timezone.utc)
    lines = spark.createDataFrame([("o1", 1, "5", at, "e6"), ("o1", 2, "7", at, "e6"), ("o2", 1, "5", at, "e7")],
                                  "order_id string, line_number long, product_id string, order_time timestamp, source_event_id string")
    fact = spark.createDataFrame([("o1", 1, 2, Decimal("3.50")), ("o1", 2, 1, Decimal(1)), ("o2", 1, 9, Decimal(9))],
                                 "order_id string, line_number long, order_qty long, line_amount_usd decimal(18,2)")
    got = {r.product_id: tuple(r)[1:] for r in behaviour.recommendation_sales(raw_events_df(spark, rows), lines, fact).collect()}
    assert got == {"5": (3, 2, 1, 2, Decimal("3.50")), "6": (1, 1, 0, 0, Decimal("0.00"))}
