"""Runnable jobs: each reads the input tables below `data_dir` and returns a DataFrame.

Every job has the signature ``job(spark, data_dir)`` so a scheduler (or a
notebook) can run it by name.  Tables are Parquet files named
``<data_dir>/<table>.parquet``.  Personal identifiers are hashed with the salt
from the Spark setting ``facetwork.pii.salt`` (a development salt otherwise).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwork.functions.timefn import utc_date, utc_text, year_month
from facetwork.plans import measures
from facetwork.plans.warehouse import RawInputs, Warehouse

SALT_SETTING = "facetwork.pii.salt"
DEVELOPMENT_SALT = "test-salt"


def pii_salt(spark: SparkSession) -> str:
    return spark.conf.get(SALT_SETTING, None) or DEVELOPMENT_SALT


# Built (lazy) warehouse plans, by session, folder, salt and table versions.
_PLANS: dict = {}
_WAREHOUSE_TABLES = ("raw_events", "raw_ip_locations", "raw_products", "store_currency", "exchange_rates")


def _table_versions(spark: SparkSession, data_dir: str) -> tuple:
    """Modification time and length of each input table path (a cheap listing, no data read)."""
    from facetwork.sources.tables import table_path
    jvm = spark.sparkContext._jvm
    out = []
    for name in _WAREHOUSE_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        st = fs.getContentSummary(p) if fs.exists(p) else None
        mtime = fs.getFileStatus(p).getModificationTime() if st is not None else None
        out.append((name, mtime, None if st is None else st.getLength(), None if st is None else st.getFileCount()))
    return tuple(out)


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The lazy warehouse plan over the tables in `data_dir`.

    Building the plan costs thousands of round trips to the JVM, so a built
    plan is reused while the session, salt and the tables' files are
    unchanged; new or rewritten table files give a fresh plan (and release
    the old one's kept staged orders).
    """
    key = (id(spark), spark.conf.get("spark.sql.session.timeZone"), data_dir, pii_salt(spark),
           _table_versions(spark, data_dir))
    wh = _PLANS.get(key)
    if wh is None:
        for old in _PLANS.values():
            old.release()
        _PLANS.clear()
        wh = Warehouse(RawInputs.read(spark, data_dir), pii_salt(spark), keep_staged_orders=True)
        _PLANS[key] = wh
    return wh


# ---------------------------------------------------------------- staging, core, mart

def stg_checkout_orders(spark, data_dir): return warehouse(spark, data_dir).stg_checkout_orders
def stg_order_lines(spark, data_dir): return warehouse(spark, data_dir).stg_order_lines
def stg_products(spark, data_dir): return warehouse(spark, data_dir).stg_products
def stg_ip_locations(spark, data_dir): return warehouse(spark, data_dir).stg_ip_locations
def stg_exchange_rates(spark, data_dir): return warehouse(spark, data_dir).stg_exchange_rates
def dim_date(spark, data_dir): return warehouse(spark, data_dir).dim_date
def dim_store(spark, data_dir): return warehouse(spark, data_dir).dim_store
def dim_geo(spark, data_dir): return warehouse(spark, data_dir).dim_geo
def dim_product(spark, data_dir): return warehouse(spark, data_dir).dim_product
def dim_device(spark, data_dir): return warehouse(spark, data_dir).dim_device
def dim_customer(spark, data_dir): return warehouse(spark, data_dir).dim_customer
def dim_currency(spark, data_dir): return warehouse(spark, data_dir).dim_currency
def fact_exchange_rate_usd(spark, data_dir): return warehouse(spark, data_dir).fact_exchange_rate_usd
def fact_sales_order_detail(spark, data_dir): return warehouse(spark, data_dir).fact_sales_order_detail
def mart_sales(spark, data_dir): return warehouse(spark, data_dir).mart_sales


# ---------------------------------------------------------------- measures

def usd_revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD revenue, orders, customers and lines by located country and order month.

    The warehouse's headline question.  Reads the sales fact and only the geo
    dimension (the country of the line's located IP), so the rest of the mart
    does not have to be built for it.
    """
    wh = warehouse(spark, data_dir)
    fact = wh.fact_sales_order_detail
    geo = wh.dim_geo.select(F.col("geo_key").alias("_geo_key"), "country_code")
    j = fact.join(geo, fact["geo_key"] == geo["_geo_key"], "left")
    return j.groupBy(
        "country_code", year_month(utc_date(F.col("order_time"))).alias("year_month")
    ).agg(
        F.coalesce(F.sum("line_amount_usd"), F.lit(0)).cast("decimal(38,2)").alias("revenue_usd"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_kpis(spark, data_dir): return measures.revenue_kpis(warehouse(spark, data_dir).mart_sales)
def revenue_by_geo(spark, data_dir): return measures.revenue_by_geo(warehouse(spark, data_dir).mart_sales)
def revenue_by_time(spark, data_dir): return measures.revenue_by_time(warehouse(spark, data_dir).mart_sales)
def revenue_by_product(spark, data_dir): return measures.revenue_by_product(warehouse(spark, data_dir).mart_sales)
def revenue_by_currency(spark, data_dir): return measures.revenue_by_currency(warehouse(spark, data_dir).mart_sales)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.conversion_funnel(RawInputs.read(spark, data_dir).raw_events)


# ---------------------------------------------------------------- IP geolocation

def _ranges(spark, data_dir):
    from facetwork.sources.tables import read_table
    return read_table(spark, data_dir, "ip_ranges")


def classify_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trimmed event IP with its 32-hex-digit address and status."""
    from facetwork.functions.ipaddr import ip_status, ip_to_address
    from facetwork.functions.text import trim_unicode

    ev = RawInputs.read(spark, data_dir).raw_events
    ips = ev.select(trim_unicode(F.col("ip")).alias("ip")).filter(
        F.col("ip").isNotNull() & (F.col("ip") != "")).distinct()
    return ips.select("ip", ip_to_address(F.col("ip")).alias("address")).withColumn(
        "ip_status", ip_status(F.col("address")))


def enrich_ip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The IP location table built from the events and the range database."""
    from facetwork.operators import geo

    return geo.enrich_ip_locations(RawInputs.read(spark, data_dir).raw_events, _ranges(spark, data_dir))


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs and events per lookup status against the 80% located-events target."""
    from facetwork.operators import geo

    ev = RawInputs.read(spark, data_dir).raw_events
    return geo.geo_coverage(geo.enrich_ip_locations(ev, _ranges(spark, data_dir)), ev)


# ---------------------------------------------------------------- profiling

def _raw_tables(spark, data_dir):
    inp = RawInputs.read(spark, data_dir)
    return {"raw_events": inp.raw_events, "raw_ip_locations": inp.raw_ip_locations, "raw_products": inp.raw_products}


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stored size of each raw table."""
    from facetwork.operators import profiling
    return profiling.table_stats(_raw_tables(spark, data_dir))


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each raw table as stored."""
    from facetwork.operators import profiling
    from facetwork.sources.tables import read_table
    stored = {n: read_table(spark, data_dir, n) for n in ("raw_events", "raw_ip_locations", "raw_products")}
    return profiling.column_catalog(spark, stored)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, blanks and approximate distinct values per raw column, worst first."""
    from facetwork.operators import profiling
    t = _raw_tables(spark, data_dir)
    ev_cols = [c for c in t["raw_events"].columns if c != "payload"]
    parts = [
        profiling.profile_columns(t["raw_events"], "raw_events", ev_cols, with_blanks=True),
        profiling.profile_columns(t["raw_ip_locations"], "raw_ip_locations"),
        profiling.profile_columns(t["raw_products"], "raw_products"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.orderBy(F.desc("null_pct"), "table_name", "column_name")


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of events per event type."""
    from facetwork.operators import profiling
    return profiling.value_distribution(RawInputs.read(spark, data_dir).raw_events, "collection")


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against distinct keys for each raw table's key."""
    from facetwork.operators import profiling
    t = _raw_tables(spark, data_dir)
    a = profiling.key_uniqueness(t["raw_events"], "raw_events", "event_id")
    b = profiling.key_uniqueness(t["raw_ip_locations"], "raw_ip_locations", "ip")
    c = profiling.key_uniqueness(t["raw_products"], "raw_products", "product_id")
    return a.unionByName(b).unionByName(c)


def event_conformance(spark, data_dir):
    from facetwork.operators import profiling
    return profiling.event_conformance(RawInputs.read(spark, data_dir).raw_events)


def event_time_range(spark, data_dir):
    from facetwork.operators import profiling
    return profiling.event_time_range(RawInputs.read(spark, data_dir).raw_events)


def json_type_census(spark, data_dir):
    from facetwork.operators import profiling
    return profiling.json_type_census(RawInputs.read(spark, data_dir).raw_events)


def json_key_census(spark, data_dir):
    from facetwork.operators import profiling
    return profiling.json_key_census(RawInputs.read(spark, data_dir).raw_events)


def path_event_types(spark, data_dir):
    from facetwork.operators import profiling
    return profiling.path_event_types(RawInputs.read(spark, data_dir).raw_events)


def ip_conformance(spark, data_dir):
    from facetwork.operators import profiling
    return profiling.ip_conformance(RawInputs.read(spark, data_dir).raw_ip_locations)


def geo_status_summary(spark, data_dir):
    from facetwork.operators import profiling
    return profiling.geo_status_summary(RawInputs.read(spark, data_dir).raw_ip_locations)


def top_countries(spark, data_dir):
    from facetwork.operators import profiling
    return profiling.top_countries(RawInputs.read(spark, data_dir).raw_ip_locations)


def product_conformance(spark, data_dir):
    from facetwork.operators import profiling
    return profiling.product_conformance(RawInputs.read(spark, data_dir).raw_products)


def top_categories(spark, data_dir):
    from facetwork.operators import profiling
    return profiling.top_categories(RawInputs.read(spark, data_dir).raw_products)


def ip_join_coverage(spark, data_dir):
    from facetwork.operators import profiling
    inp = RawInputs.read(spark, data_dir)
    return profiling.ip_join_coverage(inp.raw_events, inp.raw_ip_locations)


def product_join_coverage(spark, data_dir):
    from facetwork.operators import profiling
    inp = RawInputs.read(spark, data_dir)
    return profiling.product_join_coverage(inp.raw_events, inp.raw_products)


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event IP texts estimated with a HyperLogLog sketch, plus exact non-NULL rows."""
    from facetwork.operators.profiling import DISTINCT_IPS_LG_K, approx_distinct
    ev = RawInputs.read(spark, data_dir).raw_events
    return ev.agg(
        approx_distinct(F.col("ip"), DISTINCT_IPS_LG_K).alias("distinct_ips_approx"),
        F.count("ip").cast("bigint").alias("exact_rows"),
    )


def sample_documents(spark: SparkSession, data_dir: str, n: int = 20_000, seed: int = 7) -> DataFrame:
    """A repeatable uniform sample of n source documents (file position as identity)."""
    from facetwork.operators import profiling
    from facetwork.sources.tables import table_path
    docs = spark.read.parquet(table_path(data_dir, "event_docs")).select(
        "doc", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return profiling.sample_rows(docs, n, seed, ["_file", "_row"]).select("doc")


# ---------------------------------------------------------------- discovery and catalogue

BRAND = "aurelle"
PREFERRED_HOSTS = ["www.aurelle-us.example", "www.aurelle-uk.example"]
DEFAULT_HOST = "www.aurelle-us.example"


def _events(spark, data_dir):
    return RawInputs.read(spark, data_dir).raw_events


def _pages(spark, data_dir):
    from facetwork.sources.tables import read_table
    return read_table(spark, data_dir, "fetched_pages")


def discover_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl worklist: product ids from page views and successful carts."""
    from facetwork.operators import discovery
    return discovery.discover_products(_events(spark, data_dir))


def storefront_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand shop hosts ranked by discovered products."""
    from facetwork.operators import discovery
    return discovery.storefront_hosts(discovery.discover_products(_events(spark, data_dir)), BRAND)


def discovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetwork.operators import discovery
    wl = discovery.discover_products(_events(spark, data_dir))
    return discovery.discovery_summary(wl, discovery.storefront_hosts(wl, BRAND))


def host_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetwork.operators import discovery
    wl = discovery.discover_products(_events(spark, data_dir))
    return discovery.host_pools(spark, discovery.storefront_hosts(wl, BRAND), PREFERRED_HOSTS, DEFAULT_HOST)


def fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch attempt classified as a success or a named error."""
    from facetwork.operators import pages
    return pages.fetch_log(_pages(spark, data_dir))


def extract_jsonld_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetwork.operators import pages
    return pages.extract_jsonld_products(_pages(spark, data_dir))


def extract_page_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product attributes of every fetched page, from JSON-LD, else meta tags, title and breadcrumbs."""
    from facetwork.operators import pages
    return pages.extract_page_products(_pages(spark, data_dir))


def pending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worklist products without a final fetch outcome, most popular first."""
    from facetwork.operators import discovery, pages
    wl = discovery.discover_products(_events(spark, data_dir))
    return discovery.pending_products(wl, pages.fetch_log(_pages(spark, data_dir)))


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next fetch URL for every pending product."""
    from facetwork.operators import discovery, pages
    wl = discovery.discover_products(_events(spark, data_dir))
    # Parsing pages is the costly part, and the log is needed twice.
    log = _stored(spark, pages.fetch_log(_pages(spark, data_dir)), "fetch_log")
    pools = discovery.host_pools(spark, discovery.storefront_hosts(wl, BRAND), PREFERRED_HOSTS, DEFAULT_HOST)
    return discovery.fetch_plan(discovery.pending_products(wl, log), pools, log)


def fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetwork.operators import catalog, discovery, pages
    wl = discovery.discover_products(_events(spark, data_dir))
    return catalog.fetch_summary(pages.fetch_log(_pages(spark, data_dir)), wl)


def latest_successful_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest successful fetch per product as its clean product record."""
    from facetwork.operators import catalog, pages
    return catalog.latest_successful_products(pages.fetch_log_with_attributes(_pages(spark, data_dir)))


def dedupe_prefer_named(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetwork.operators import catalog
    return catalog.dedupe_prefer_named(RawInputs.read(spark, data_dir).raw_products)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetwork.operators import catalog, discovery
    inp = RawInputs.read(spark, data_dir)
    return catalog.catalog_coverage(inp.raw_products, discovery.discover_products(inp.raw_events))


def validate_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetwork.operators import catalog
    p = RawInputs.read(spark, data_dir).raw_products
    return catalog.validate_load(p, p, "product_id")


def load_product_catalog(spark: SparkSession, data_dir: str, source_file: str = "raw_products.parquet") -> DataFrame:
    """The product table loaded from the crawl log: one row per id, named rows preferred."""
    from facetwork.operators import catalog
    chosen = catalog.choose_named_rows(RawInputs.read(spark, data_dir).raw_products)
    return chosen.withColumn("_loaded_at", F.current_timestamp()).withColumn("_source_file", F.lit(source_file))


def _next_version(spark: SparkSession, df: DataFrame, table_dir: str | None) -> DataFrame:
    """Write the next version of a table (below the checkpoint folder if none is named) and read it back."""
    from facetwork.session import new_work_dir
    from facetwork.sources.sinks import read_current, write_next_version
    table_dir = table_dir or new_work_dir(spark, "products")
    write_next_version(df, table_dir)
    return read_current(spark, table_dir, df.schema)


def patch_products(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Stored product rows patched with the latest fetch facts of each product, written as a new version."""
    from facetwork.sources.upsert import upsert_patch
    inp = RawInputs.read(spark, data_dir)
    pages_df = _pages(spark, data_dir)
    latest = pages_df.groupBy("product_id").agg(F.max_by(
        F.struct("host", "source_url", "http_status", "crawled_at"), F.col("crawled_at")).alias("_r"))
    updates = latest.select(
        "product_id", F.col("_r.host").alias("host"), F.col("_r.source_url").alias("source_url"),
        F.col("_r.http_status").cast("string").alias("http_status"),
        utc_text(F.col("_r.crawled_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("crawled_at"),
    )
    patched = upsert_patch(inp.raw_products, updates, "product_id", ["host", "source_url", "http_status", "crawled_at"])
    return _next_version(spark, patched, table_dir)


def all_product_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetwork.operators import discovery
    return discovery.all_product_refs(_events(spark, data_dir))


def repair_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetwork.operators import catalog
    return catalog.repair_categories(warehouse(spark, data_dir).stg_products)


# ---------------------------------------------------------------- customer behaviour

def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table below the checkpoint folder and read it back."""
    from facetwork.session import new_work_dir
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def build_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per device, with their length and how far each got towards an order."""
    from facetwork.plans import behaviour
    return behaviour.build_visits(RawInputs.read(spark, data_dir).raw_events, pii_salt(spark))


def marketing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and USD revenue by the last marketing source seen on the ordering device."""
    from facetwork.plans import behaviour
    wh = warehouse(spark, data_dir)
    credited = behaviour.credited_touches(wh.inputs.raw_events, wh.stg_checkout_orders)
    return behaviour.marketing_revenue(_stored(spark, credited, "credited_touches"), wh.fact_sales_order_detail)


def recommendation_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """What product recommendations earn: clicks, and later sales on the clicking devices."""
    from facetwork.plans import behaviour
    wh = warehouse(spark, data_dir)
    return behaviour.recommendation_sales(wh.inputs.raw_events, wh.stg_order_lines, wh.fact_sales_order_detail)


def resolve_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer for all devices and accounts that events link."""
    from facetwork.plans import behaviour
    return behaviour.resolve_customers(RawInputs.read(spark, data_dir).raw_events, pii_salt(spark))


def share_events_without_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events for analysis, with people only as salted hashes, written as a table."""
    from facetwork.plans import behaviour
    return _stored(spark, behaviour.share_events(RawInputs.read(spark, data_dir).raw_events, pii_salt(spark)), "shared_events")


def sales_at_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line in USD at the published rate of its order day."""
    from facetwork.functions.timefn import utc_date as day_of
    from facetwork.plans import behaviour
    from facetwork.sources.tables import read_table
    lines = warehouse(spark, data_dir).stg_order_lines
    last_day = lines.agg(F.max(day_of(F.col("order_time"))).alias("last_day"))
    daily = behaviour.daily_rates(read_table(spark, data_dir, "daily_exchange_rates"), last_day)
    return behaviour.sales_at_daily_rates(lines, _stored(spark, daily, "daily_rates"))


# ---------------------------------------------------------------- data-quality checks

_WRITTEN: dict = {}


def written_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse as tables below the checkpoint folder, written once while the input tables are unchanged.

    Data tests read most models several times, so they run on stored tables.
    """
    from facetwork.plans.warehouse import materialize
    from facetwork.session import new_work_dir
    key = (id(spark), data_dir, pii_salt(spark), _table_versions(spark, data_dir))
    if key not in _WRITTEN:
        _WRITTEN.clear()
        _WRITTEN[key] = materialize(Warehouse(RawInputs.read(spark, data_dir), pii_salt(spark)), new_work_dir(spark, "tested"))
    return _WRITTEN[key]


def check_not_null_columns(spark, data_dir):
    from facetwork.operators import quality
    return quality.check_not_null(quality.warehouse_tables(written_warehouse(spark, data_dir)), quality.NOT_NULL_RULES)


def check_value_ranges(spark, data_dir):
    from facetwork.operators import quality
    return quality.check_ranges(quality.warehouse_tables(written_warehouse(spark, data_dir)), quality.RANGE_RULES)


def check_accepted_values(spark, data_dir):
    from facetwork.operators import quality
    return quality.check_accepted_values(quality.warehouse_tables(written_warehouse(spark, data_dir)), quality.ACCEPTED_VALUE_RULES)


def check_unique_keys(spark, data_dir):
    from facetwork.operators import quality
    return quality.check_unique(quality.warehouse_tables(written_warehouse(spark, data_dir)), quality.UNIQUE_RULES)


def check_fact_relationships(spark, data_dir):
    from facetwork.operators import quality
    wh = written_warehouse(spark, data_dir)
    return quality.check_relationships(wh.fact_sales_order_detail, quality.fact_relationship_rules(wh))


def check_domain_currency(spark, data_dir):
    from facetwork.operators import quality
    return quality.check_domain_currency(written_warehouse(spark, data_dir).stg_order_lines)


def check_row_parity(spark, data_dir):
    from facetwork.operators import quality
    wh = written_warehouse(spark, data_dir)
    return quality.check_row_parity(wh.fact_sales_order_detail, wh.stg_order_lines)


def check_sum_parity(spark, data_dir):
    from facetwork.operators import quality
    wh = written_warehouse(spark, data_dir)
    return quality.check_sum_parity(wh.fact_sales_order_detail, wh.mart_sales)


def check_no_raw_pii(spark, data_dir):
    from facetwork.operators import quality
    return quality.check_no_raw_pii(spark, warehouse(spark, data_dir).models())


# ---------------------------------------------------------------- documents, exports, loads

def normalize_options(spark, data_dir):
    from facetwork.operators.options import normalize_options as run
    return run(_events(spark, data_dir))


def _docs(spark, data_dir):
    from facetwork.sources.tables import read_table
    return read_table(spark, data_dir, "event_docs")


def normalize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source documents made safe for a fixed-schema table."""
    from facetwork.sources import documents
    return documents.normalize_documents(_docs(spark, data_dir))


def land_event_documents(spark: SparkSession, data_dir: str, run_id: str = "run_landing") -> DataFrame:
    """Source documents landed as raw event rows (normalised payload, declared text columns)."""
    from facetwork.sources import documents
    return documents.land_event_documents(_docs(spark, data_dir), run_id)


def export_event_documents(spark: SparkSession, data_dir: str, part_size: int = 1_000_000,
                           target_dir: str | None = None) -> DataFrame:
    """Export raw events as key-ordered gzip JSON Lines parts.

    A scheduled run names a lasting `target_dir`: it resumes what an earlier
    run there left undone.  Otherwise a new folder below the checkpoint folder
    is used.
    """
    from facetwork.session import new_work_dir
    from facetwork.sources import export
    ev = RawInputs.read(spark, data_dir).raw_events
    return export.export_table(ev, "raw_events", "event_id", target_dir or new_work_dir(spark, "export"), part_size=part_size)


def move_raw_tables(spark: SparkSession, data_dir: str, part_size: int = 1_000_000, target_dir: str | None = None) -> DataFrame:
    """Move the three raw tables through gzip JSON Lines files into new tables and compare their rows.

    A run that names the `target_dir` of one that stopped goes on with it.
    """
    from facetwork.session import new_work_dir
    from facetwork.sources.move import move_table
    inp, target = RawInputs.read(spark, data_dir), target_dir or new_work_dir(spark, "moved")
    moved = [move_table(df, table, target, part_size) for table, df in (
        ("events", inp.raw_events), ("ip_locations", inp.raw_ip_locations), ("products", inp.raw_products))]
    return moved[0].union(moved[1]).union(moved[2])


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the announced files into the raw tables and return every loaded line."""
    from facetwork.session import new_work_dir
    from facetwork.sources.tables import table_path
    from facetwork.streaming import ingest
    work = new_work_dir(spark, "ingest")
    ingest.ingest_stream(spark, table_path(data_dir, "file_arrivals"), f"{work}/tables", f"{work}/checkpoint")
    return ingest.loaded_lines(spark, f"{work}/tables")


def refresh_sales_incremental(spark: SparkSession, data_dir: str, new_run_ids=None) -> DataFrame:
    """Build the fact without the newest run, land that run, refresh only its months.

    By default the newest `_run_id` of the events counts as newly landed, for
    events and IP lookups alike.  Returns the refreshed stored fact, which
    equals a full rebuild.
    """
    from facetwork.plans.incremental import refresh_fact
    from facetwork.plans.star import FACT_COLUMNS
    from facetwork.plans.warehouse import write_fact
    from facetwork.session import new_work_dir
    inp = RawInputs.read(spark, data_dir)
    if new_run_ids is None:
        new_run_ids = [inp.raw_events.agg(F.max("_run_id")).first()[0]]
    is_new = F.col("_run_id").isin(*new_run_ids)
    is_old = ~F.coalesce(is_new, F.lit(False))
    work = new_work_dir(spark, "refresh")
    table = f"{work}/fact_sales_order_detail"
    before = RawInputs(inp.raw_events.filter(is_old), inp.raw_ip_locations.filter(is_old), inp.raw_products,
                       inp.store_currency, inp.exchange_rates)
    write_fact(Warehouse(before, pii_salt(spark)).fact_sales_order_detail, table)
    refresh_fact(inp, pii_salt(spark), inp.raw_events.filter(is_new), table, f"{work}/staging", inp.raw_ip_locations.filter(is_new))
    return spark.read.parquet(table).select(*FACT_COLUMNS)


def refresh_warehouse(spark: SparkSession, data_dir: str, new_runs_from: str = "run_20200611",
                      new_crawls_from: str = "2020-06-24") -> DataFrame:
    """Build the warehouse without the newest rows, let them land, refresh what they change and return the mart.

    Events and IP lookups count as new by `_run_id`, products by `crawled_at`.
    """
    from facetwork.plans.refresh import refresh_warehouse as refresh
    from facetwork.plans.warehouse import materialize
    from facetwork.session import new_work_dir
    inp, out = RawInputs.read(spark, data_dir), new_work_dir(spark, "refresh")
    landed = {"raw_events": F.col("_run_id") >= new_runs_from, "raw_ip_locations": F.col("_run_id") >= new_runs_from,
              "raw_products": F.col("crawled_at") >= new_crawls_from}
    new = {name: getattr(inp, name).where(is_new) for name, is_new in landed.items()}
    old = {name: getattr(inp, name).where(~F.coalesce(is_new, F.lit(False))) for name, is_new in landed.items()}
    materialize(Warehouse(replace(inp, **old), pii_salt(spark)), out)
    return refresh(replace(inp, **new), pii_salt(spark), out).mart_sales


def profile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per nested payload path of the raw events: types, presence, emptiness, an example."""
    from facetwork.operators.document_profile import profile_documents as run
    return run(_events(spark, data_dir), "payload")


# ---------------------------------------------------------------- scheduled runs that write

def run_ip_enrichment(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the IP location table, then report IPs and events per status against the target."""
    from facetwork.operators import geo
    ev = RawInputs.read(spark, data_dir).raw_events
    path = f"{out_dir.rstrip('/')}/ip_locations"
    geo.enrich_ip_locations(ev, _ranges(spark, data_dir)).write.mode("overwrite").parquet(path)
    return geo.geo_coverage(spark.read.parquet(path), ev)


def run_product_discovery(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the worklist (most referenced first) and the brand hosts; return the summary."""
    from facetwork.operators import discovery
    from facetwork.sources.sinks import write_lines
    out = out_dir.rstrip("/")
    discovery.write_worklist(discovery.discover_products(_events(spark, data_dir)), f"{out}/worklist")
    wl = spark.read.option("header", True).schema("product_id string, url string, event_count bigint").csv(f"{out}/worklist")
    hosts = discovery.storefront_hosts(wl, BRAND)
    write_lines(hosts.orderBy(F.desc("products"), "host"), "host", f"{out}/hosts")
    return discovery.discovery_summary(wl, hosts)


def run_fetch_log_append(spark: SparkSession, data_dir: str, log_path: str) -> DataFrame:
    """Append this run's classified fetch attempts to the crawl log and return the whole log."""
    from facetwork.operators import pages
    from facetwork.sources.sinks import append_table
    append_table(pages.fetch_log(_pages(spark, data_dir)), log_path)
    return spark.read.parquet(log_path)


PRODUCT_TABLE_SCHEMA = (
    "product_id string, success string, http_status string, error string, product_name string, sku string, "
    "price string, currency string, category string, image_url string, description string, source_url string, "
    "host string, crawled_at string, _loaded_at timestamp, _source_file string"
)


def run_product_load(spark: SparkSession, data_dir: str, table_dir: str,
                     source_file: str = "raw_products.parquet") -> DataFrame:
    """Replace whole product rows by id in a new table version; report counts and validation."""
    from facetwork.operators import catalog
    from facetwork.sources.sinks import read_current, write_next_version
    from facetwork.sources.upsert import upsert_counts, upsert_replace
    raw = RawInputs.read(spark, data_dir).raw_products
    updates = load_product_catalog(spark, data_dir, source_file)
    current = read_current(spark, table_dir, PRODUCT_TABLE_SCHEMA)
    counts = upsert_counts(current, updates).collect()[0]
    version = write_next_version(upsert_replace(current, updates), table_dir)
    stored = spark.read.parquet(f"{table_dir.rstrip('/')}/version={version:06d}")
    check = catalog.validate_load(stored, raw, "product_id")
    return check.select(F.lit(version).alias("version"), F.lit(counts.inserted).cast("bigint").alias("inserted"),
                        F.lit(counts.modified).cast("bigint").alias("modified"), "*")


def run_fetched_product_load(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Replace product rows by their newest successful fetch in a new table version; report counts."""
    from facetwork.sources.sinks import read_current, write_next_version
    from facetwork.sources.upsert import upsert_counts, upsert_replace
    fresh = latest_successful_products(spark, data_dir).withColumn("crawled_at", utc_text(F.col("crawled_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")) \
        .withColumns({"success": F.lit("True"), "_loaded_at": F.current_timestamp(), "_source_file": F.lit("fetched_pages")}).checkpoint()
    current = read_current(spark, table_dir, PRODUCT_TABLE_SCHEMA)
    counts = upsert_counts(current, fresh).checkpoint()
    version = write_next_version(upsert_replace(current, fresh), table_dir)
    return counts.select(F.lit(version).alias("version"), "inserted", "modified")


def run_landing(spark: SparkSession, data_dir: str, raw_dir: str, run_id: str) -> DataFrame:
    """Append landed documents to the raw events (by event type) and report skipped lines."""
    from facetwork.sources import documents
    from facetwork.sources.sinks import write_raw_events
    docs = _docs(spark, data_dir)
    landed = documents.land_event_documents(docs, run_id).checkpoint()
    write_raw_events(landed, raw_dir)
    return documents.count_skipped(docs, landed)


def run_daily_load(spark: SparkSession, data_dir: str, run_id: str = "run_daily", folder: str | None = None) -> DataFrame:
    """The daily run: land new documents and announced files, bring the warehouse up to date, test it, return the sales fact.

    A scheduled run names a lasting `folder`, where each day adds to the one
    before; otherwise a new folder below the checkpoint folder is used.  It
    holds the landed raw rows, the warehouse and the reports.
    """
    from facetwork.plans.daily import run_day
    from facetwork.session import new_work_dir
    from facetwork.sources.tables import table_path
    return run_day(RawInputs.read(spark, data_dir), _docs(spark, data_dir), table_path(data_dir, "file_arrivals"),
                   folder or new_work_dir(spark, "daily"), pii_salt(spark), run_id).fact_sales_order_detail


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every warehouse data test with its failures and PASS, WARN or ERROR."""
    from facetwork.operators import quality
    return quality.quality_report(written_warehouse(spark, data_dir))


def write_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled build: write staged orders, dimensions, facts and the mart below the
    checkpoint folder, then report each written table's rows."""
    from facetwork.plans.warehouse import Warehouse as Build, materialize
    from facetwork.session import new_work_dir
    built = materialize(Build(RawInputs.read(spark, data_dir), pii_salt(spark)), new_work_dir(spark, "warehouse"))
    names = ("stg_checkout_orders",) + Build.DIMENSIONS + Build.FACTS + ("mart_sales",)
    counts = [getattr(built, n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
