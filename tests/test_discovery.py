"""Product discovery, pending work and fetch planning on made-up events."""

from datetime import datetime

from pyspark.sql import functions as F

from facetwork.operators import catalog, discovery
from tests.helpers import raw_event, raw_events_df


def _events(spark):
    rows = [
        raw_event(event_id="1", collection="view_product_detail", product_id=" 11 ", current_url="https://www.brand-a.example/p/11"),
        raw_event(event_id="2", collection="view_product_detail", product_id=None, viewing_product_id="12",
                  current_url="https://WWW.Brand-B.example:443/p/12"),
        raw_event(event_id="3", collection="select_product_option", product_id="", viewing_product_id="99",
                  current_url="https://x"),
        raw_event(event_id="4", collection="product_view_all_recommend_clicked", product_id="11",
                  current_url="https://www.brand-a.example/zzz", referrer_url="https://www.brand-a.example/aaa"),
        raw_event(event_id="5", collection="checkout_success",
                  payload_doc={"cart_products": [{"product_id": 13, "amount": 1}, {"product_id": 11.0, "amount": 2}],
                               "recommendation_product_id": "14"}),
        raw_event(event_id="6", collection="view_listing_page", product_id="50"),
        raw_event(event_id="7", collection="checkout", payload_doc={"cart_products": [{"product_id": 15}]}),
    ]
    return raw_events_df(spark, rows)


def test_worklist(spark):
    wl = {r.product_id: (r.url, r.event_count) for r in discovery.discover_products(_events(spark)).collect()}
    assert wl == {"11": ("https://www.brand-a.example/p/11", 3), "12": ("https://WWW.Brand-B.example:443/p/12", 1),
                  "13": (None, 1)}
    refs = {r.product_id: (r.references, r.sources) for r in discovery.all_product_refs(_events(spark)).collect()}
    assert refs["11"] == (3, ["page", "success_cart"]) and refs["14"] == (1, ["recommendation"])
    assert refs["15"] == (1, ["cart"])


def test_hosts_pending_and_plan(spark):
    wl = discovery.discover_products(_events(spark))
    hosts = discovery.storefront_hosts(wl, "Brand")
    assert sorted((r.host, r.products, r.rank) for r in hosts.collect()) == [
        ("www.brand-a.example", 1, 1), ("www.brand-b.example", 1, 1)]
    pools = discovery.host_pools(spark, hosts, ["www.brand-b.example", "www.none.example"], "www.default.example", 10)
    assert sorted(tuple(r) for r in pools.collect()) == [
        ("www.brand-a.example", "fallback", 1), ("www.brand-b.example", "primary", 1)]
    log = spark.createDataFrame([
        ("11", "www.brand-b.example", 404, datetime(2020, 6, 1), False, "not_found"),
        ("12", "www.brand-b.example", 403, datetime(2020, 6, 1), False, "http_403"),
        ("12", "www.brand-b.example", 403, datetime(2020, 6, 2), False, "http_403"),
        ("13", "www.brand-b.example", 403, datetime(2020, 6, 1), False, "http_403"),
        ("13", "www.brand-b.example", 404, datetime(2020, 6, 2), False, "not_found"),
    ], "product_id string, host string, http_status int, crawled_at timestamp, success boolean, error string")
    pending = discovery.pending_products(wl, log)
    assert [(r.product_id, r.rank) for r in pending.orderBy("rank").collect()] == [("12", 1)]
    plan = {r.product_id: r for r in discovery.fetch_plan(pending, pools, log, retries=2).collect()}
    assert plan["12"].attempt == 3 and plan["12"].pool == "primary"
    assert plan["12"].url == "https://www.brand-b.example/catalog/product/view/id/12"
    assert discovery.fetch_plan(pending, pools, log, retries=0).count() == 0
    summary = catalog.fetch_summary(log.withColumn("success", F.col("success")), wl).collect()
    assert {r.http_status: (r.attempts, r.finished, r.total) for r in summary} == {404: (2, 2, 3), 403: (3, 2, 3)}


def test_global_row_number_is_consecutive(spark):
    from facetwork.operators.ordering import global_row_number
    df = spark.range(0, 1000).repartition(7).withColumn("k", (F.col("id") * 7919) % 1000)
    ranked = global_row_number(df, [F.desc("k")], "rank").collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))
    assert all(r["k"] == 1000 - r["rank"] for r in ranked)
