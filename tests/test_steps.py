"""Jobs that write: tables written, appended or versioned, and their reports."""

from facetwork import jobs


def test_ip_enrichment_writes_and_reports(spark, sf001, scratch):
    rep = {r.geo_status: r for r in jobs.run_ip_enrichment(spark, sf001, scratch).collect()}
    written = spark.read.parquet(f"{scratch}/ip_locations")
    assert written.count() == sum(r.ips for r in rep.values())
    assert rep["FOUND"].meets_target in (True, False)


def test_discovery_writes_ordered_worklist_and_hosts(spark, sf001, scratch):
    s = jobs.run_product_discovery(spark, sf001, scratch).collect()[0]
    wl = spark.read.option("header", True).csv(f"{scratch}/worklist").collect()
    counts = [int(r.event_count) for r in wl]
    assert counts == sorted(counts, reverse=True) and len(wl) == s.unique_products
    hosts = [r.value for r in spark.read.text(f"{scratch}/hosts").collect()]
    assert hosts[:len(s.top_hosts)] == s.top_hosts


def test_fetch_log_only_appends(spark, sf001, scratch):
    log = f"{scratch}/fetch_log"
    n1 = jobs.run_fetch_log_append(spark, sf001, log).count()
    n2 = jobs.run_fetch_log_append(spark, sf001, log).count()
    assert n2 == 2 * n1


def test_landing_appends_by_event_type(spark, sf001, scratch):
    rep = jobs.run_landing(spark, sf001, f"{scratch}/raw", "run_x").collect()[0]
    raw = spark.read.parquet(f"{scratch}/raw")
    assert raw.count() == rep.landed and rep.lines == rep.landed + rep.skipped and rep.skipped > 0
    assert "collection" in raw.columns
