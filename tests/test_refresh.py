"""A refreshed warehouse equals a full build; months without a change keep their files."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from facetwork.plans import refresh
from facetwork.plans.warehouse import RawInputs, Warehouse, materialize

SALT = "test-salt"


def _rows(df):
    return sorted(map(str, df.collect()))


def _files(root):
    """Digest of every data file of the month tables, by month folder."""
    months = {}
    for folder, _, files in os.walk(root.replace("file:", "")):
        if "order_month=" in folder and "/_aside/" not in folder:
            months[folder] = {f: hashlib.sha256(open(os.path.join(folder, f), "rb").read()).hexdigest() for f in files if f.endswith(".parquet")}
    return months


def _split(inp, events, ips, products):
    """(rows before, newly landed rows) by one condition a raw table."""
    parts = []
    for keep in (lambda c: ~F.coalesce(F.expr(c), F.lit(False)), F.expr):
        parts.append(RawInputs(inp.raw_events.where(keep(events)), inp.raw_ip_locations.where(keep(ips)), inp.raw_products.where(keep(products)),
                               inp.store_currency, inp.exchange_rates))
    return parts


def _shop_event(eid, order, ts, product=1, **more):
    from tests.helpers import raw_event
    doc = {"_id": eid, "cart_products": [{"product_id": product, "amount": 1, "price": "10.00", "currency": "$"}]}
    return raw_event(**{"event_id": eid, "collection": "checkout_success", "time_stamp": str(ts), "ip": "8.8.8.8", "device_id": "d" + order,
                        "store_id": "1", "current_url": "https://us.shop.example/x", "order_id": order, "payload_doc": doc, **more})


APRIL, MAY, JUNE = 1585699200, 1588291200, 1590969600


# Events, lookups and crawls are made up for the tests.
@pytest.mark.parametrize("stop", [False, True])
def test_only_months_with_changes_are_rewritten(spark, scratch, monkeypatch, stop):
    from decimal import Decimal

    from tests.helpers import inputs
    seeds = ([("us.shop.example", "USD", "US"), ("de.shop.example", "EUR", "DE")], [("USD", "US Dollar", "$", Decimal("1")), ("EUR", "Euro", "€", Decimal("1.1"))])
    old = [_shop_event("b", "1", MAY), _shop_event("c", "2", APRIL, 2), _shop_event("e", "3", JUNE, 3, ip="9.9.9.9"), _shop_event("n", "5", "x", 4)]
    # An earlier copy of order 1 moves it from May to April; product 3 gets a name, so June's mart changes but not its fact.
    new = [_shop_event("a", "1", APRIL)], [{"ip": "7.7.7.7", "country_code": "US", "geo_status": "FOUND"}], \
        [{"product_id": "3", "product_name": "Ring", "success": "True", "crawled_at": "2020-06-25 00:00:00"}]
    both = inputs(spark, old + new[0], new[1], new[2], *seeds)
    materialize(Warehouse(inputs(spark, old, [], [], *seeds), SALT), scratch)
    files = _files(scratch)
    if stop:
        write = refresh.write_months
        monkeypatch.setattr(refresh, "write_months", lambda rows, name, path: 1 / 0 if name == "mart_sales" else write(rows, name, path))
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_warehouse(inputs(spark, *new, *seeds), SALT, scratch)
        monkeypatch.undo()
    built = refresh.refresh_warehouse(inputs(spark, *new, *seeds), SALT, scratch)
    want = Warehouse(both, SALT)
    for name in (*Warehouse.DIMENSIONS, *Warehouse.FACTS, "mart_sales"):
        assert _rows(getattr(built, name)) == _rows(getattr(want, name)), name
    now = _files(scratch)
    changed = {tuple(folder.rsplit("/", 2)[1:]) for folder in now if now[folder] != files.get(folder)}
    assert {m for t, m in changed if t == "fact_sales_order_detail"} == {"order_month=2020-04", "order_month=2020-05"}
    assert {m for t, m in changed if t == "mart_sales"} == {"order_month=2020-04", "order_month=2020-05", "order_month=2020-06"}
