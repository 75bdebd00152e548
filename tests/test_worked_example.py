"""A small shop, built row by row, run through the whole warehouse.

Two shops (one in euros, one in dollars), two IPs (one located, one not),
three products, six events with a duplicate order, a test shop, an empty
cart and a non-success event.  All values are made up for the test.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from facetwork.operators import quality
from facetwork.plans import measures, star
from facetwork.plans.warehouse import Warehouse
from tests.helpers import inputs, raw_event

SALT = "test-salt"
IP_A, IP_B = "81.2.69.160", "8.8.8.8"


def cart(*items):
    return [{"product_id": p, "amount": q, "price": price, "currency": "€", "option": ""} for p, q, price in items]


def checkout(event_id, order_id, ts, host, ip, cart_items, user=None, device=None, collection="checkout_success"):
    doc = {"_id": event_id, "collection": collection, "cart_products": cart_items, "order_id": order_id}
    return raw_event(event_id=event_id, collection=collection, time_stamp=str(ts), ip=ip,
                     user_agent="Mozilla/5.0 (Windows NT 10.0)", resolution="1920x1080",
                     user_id_db=user or "", device_id=device or "dev-" + event_id, store_id="1" if "de." in host else "2",
                     current_url=f"https://{host}/checkout/onepage/success/", order_id=order_id, payload_doc=doc,
                     email_address="")


@pytest.fixture(scope="module")
def wh(spark):
    events = [
        checkout("e1", "1001.0", 1589716800, "de.shop.example", IP_A, cart((11, 2, "1.234,56"), (12, 1, "100,00")), user="7"),
        checkout("e2", "1001", 1589720400, "de.shop.example", IP_A, cart((11, 9, "1,00")), user="7"),
        checkout("e3", "1002", 1590969600, "us.shop.example", IP_B, cart((13, 1, "1,000.50"), (11, 1, "n/a")), device="d1"),
        checkout("e4", "1003", 1590969600, "stage.shop.example", IP_A, cart((11, 1, "5.00")), device="d2"),
        checkout("e5", "1004", 1590969600, "us.shop.example", IP_B, [], device="d3"),
        checkout("e6", "", 1590969600, "us.shop.example", IP_B, cart((11, 1, "1")), device="d1", collection="checkout"),
    ]
    ips = [
        {"ip": IP_A, "country_code": "de", "country_name": "Germany", "region_name": "-", "city_name": "Berlin",
         "latitude": "52.5", "longitude": "13.4", "event_count": "3", "geo_status": "FOUND"},
        {"ip": IP_B, "country_code": "", "geo_status": "NOT_FOUND", "event_count": "3"},
    ]
    products = [
        {"product_id": "11", "product_name": "Solitaire", "category": "Wedding Rings", "success": "True",
         "http_status": "200", "error": "", "crawled_at": "2020-06-10 10:00:00.000000", "host": "h", "source_url": "u"},
        {"product_id": "12", "success": "False", "http_status": "404", "error": "not_found",
         "crawled_at": "2020-06-10 10:00:00.000000", "host": "h", "source_url": "u"},
    ]
    stores = [("de.shop.example", "EUR", "DE"), ("us.shop.example", "USD", "US")]
    rates = [("EUR", "Euro", "€", Decimal("1.14")), ("USD", "US Dollar", "$", Decimal("1"))]
    return Warehouse(inputs(spark, events, ips, products, stores, rates), SALT)


def test_staged_orders_and_fact(wh):
    orders = {r.order_id: r for r in wh.stg_checkout_orders.collect()}
    assert set(orders) == {"1001", "1002", "1004"}
    assert orders["1001"].source_event_id == "e1"
    fact = wh.fact_sales_order_detail.collect()
    assert len(fact) == 4
    usd = sorted([r.line_amount_usd for r in fact if r.line_amount_usd is not None])
    assert usd == [Decimal("114.00"), Decimal("1000.50"), Decimal("2814.80")]
    assert sum(r.line_amount_usd is None for r in fact) == 1


def test_dimension_sizes(wh):
    assert wh.dim_customer.count() == 4
    assert wh.dim_product.count() == 4
    assert wh.dim_date.count() == 367
    assert wh.fact_exchange_rate_usd.count() == 732
    names = {r.product_id: (r.product_name, r.category_group_name, r.source_url_count) for r in wh.dim_product.collect()}
    assert names["11"] == ("Solitaire", "Rings", 1)
    assert names["12"] == ("Unknown", "Unknown", 0)


def test_mart_measures(wh):
    k = measures.revenue_kpis(wh.mart_sales).collect()[0]
    assert (k.revenue_usd, k.orders, k.customers, k.lines) == (Decimal("3929.30"), 2, 2, 4)
    by = {(r.country_code, r.year_month): r.revenue_usd
          for r in wh.mart_sales.groupBy("country_code", "year_month").agg(
              F.coalesce(F.sum("line_amount_usd"), F.lit(0)).alias("revenue_usd")).collect()}
    assert by[("DE", "2020-05")] == Decimal("2928.80")
    assert by[(None, "2020-06")] == Decimal("1000.50")


def test_quality_report_has_two_warnings(wh):
    rep = quality.quality_report(wh).collect()
    assert sorted(r.status for r in rep if r.status != "PASS") == ["WARN", "WARN"]
    assert len(rep) == 68


def test_store_takes_its_most_ordered_domain(spark):
    orders = spark.createDataFrame([("1", "a.example"), ("1", "b.example"), ("1", "b.example"), ("2", "d.example"), ("2", "c.example"),
                                    (None, "a.example")], "store_id string, store_domain string")
    seed = spark.createDataFrame([("b.example", "EUR", "DE"), ("c.example", "GBP", None)],
                                 "store_domain string, currency_code string, market_country_code string")
    got = {r.store_id: (r.store_domain, r.currency_code, r.market_country_code, r.is_unknown) for r in star.dim_store(orders, seed).collect()}
    assert got == {"1": ("b.example", "EUR", "DE", False), "2": ("c.example", "GBP", None, False), None: ("Unknown", None, None, True)}


def test_product_takes_details_of_successful_crawls_only(spark):
    products = spark.createDataFrame(
        [("1", "Ring A", "k", "Rings", "d", "i", "u", "h", True), ("2", "Gone", "k", "Rings", "d", "i", "u", "h", False)],
        "product_id string, product_name string, category_name string, category_group_name string, product_description string, "
        "image_url string, representative_url string, representative_host string, is_crawl_success boolean")
    lines = spark.createDataFrame([("1",), ("1",), ("2",), ("3",), (None,)], "product_id string")
    got = {r.product_id: (r.product_name, r.category_group_name, r.source_url_count, r.is_unknown)
           for r in star.dim_product(lines, products).collect()}
    assert got == {"1": ("Ring A", "Rings", 1, False), "2": ("Unknown", "Unknown", 0, False), "3": ("Unknown", "Unknown", 0, False),
                   None: ("Unknown", "Unknown", 0, True)}


def test_no_line_lost_and_totals_agree(wh):
    assert quality.check_row_parity(wh.fact_sales_order_detail, wh.stg_order_lines).count() == 0
    assert quality.check_sum_parity(wh.fact_sales_order_detail, wh.mart_sales).count() == 0
    assert quality.check_no_raw_pii(wh.inputs.raw_events.sparkSession, wh.models()).count() == 0
