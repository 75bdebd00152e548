"""Product discovery: the crawl worklist, storefront hosts, host pools and fetch plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetwork.functions.text import strip_zero_fraction, trim_unicode
from facetwork.functions.web import url_host
from facetwork.operators.ordering import global_row_number

# Event types whose rows reference the product page being viewed.
PRODUCT_EVENT_TYPES = (
    "view_product_detail", "select_product_option", "select_product_option_quality",
    "add_to_cart_action", "product_detail_recommendation_visible",
    "product_detail_recommendation_noticed", "back_to_product_action", "view_all_recommend",
    "product_view_all_recommend_clicked",
)
# The one product event type whose product page is the referrer, not the current page.
REFERRER_EVENT_TYPE = "product_view_all_recommend_clicked"
SUCCESS_CART_TYPE = "checkout_success"
OTHER_CART_TYPES = ("view_shopping_cart", "checkout")
PRODUCT_URL_PATH = "/catalog/product/view/id/"


def _clean_id(c: Column) -> Column:
    t = trim_unicode(c)
    return F.when(t != "", t)


def page_refs(events: DataFrame) -> DataFrame:
    """(product_id, url) per product-page event; the id falls back to the viewed product."""
    ev = events.filter(F.col("collection").isin(*PRODUCT_EVENT_TYPES))
    url = F.when(F.col("collection") == REFERRER_EVENT_TYPE, F.col("referrer_url")).otherwise(F.col("current_url"))
    return ev.select(
        _clean_id(F.coalesce(F.col("product_id"), F.col("viewing_product_id"))).alias("product_id"),
        url.alias("url"),
    ).filter(F.col("product_id").isNotNull())


def cart_refs(events: DataFrame, collections=(SUCCESS_CART_TYPE,)) -> DataFrame:
    """(product_id, NULL url) per cart line of the given event types; orders are not merged."""
    cart = F.expr("try_variant_get(try_parse_json(payload), '$.cart_products', 'array<variant>')")
    items = events.filter(F.col("collection").isin(*collections)).select(F.explode(cart).alias("_i"))
    pid = strip_zero_fraction(F.try_variant_get(F.col("_i"), "$.product_id", "string"))
    return items.select(_clean_id(pid).alias("product_id"), F.lit(None).cast("string").alias("url")).filter(
        F.col("product_id").isNotNull())


def discover_products(events: DataFrame) -> DataFrame:
    """The crawl worklist: every referenced product id, a sample page URL and a count.

    Page and cart references are unioned and counted per id and URL, which
    hashing does without a sort; only those counts are sorted for the greatest
    non-empty URL.
    """
    refs = page_refs(events).unionByName(cart_refs(events))
    per_url = refs.groupBy("product_id", F.when(F.col("url") != "", F.col("url")).alias("url")).agg(F.count(F.lit(1)).alias("n"))
    return per_url.groupBy("product_id").agg(F.max("url").alias("url"), F.sum("n").alias("event_count"))


def write_worklist(worklist: DataFrame, path: str) -> None:
    """Write the worklist as header CSV, most referenced first (globally sorted parts)."""
    worklist.orderBy(F.desc("event_count"), "product_id").write.mode("overwrite").csv(path, header=True)


def storefront_hosts(worklist: DataFrame, brand: str) -> DataFrame:
    """Brand hosts ranked by how many products have their sample URL there."""
    h = worklist.filter(F.col("url").isNotNull()).select(url_host(F.col("url")).alias("host"))
    h = h.filter(F.col("host").contains(brand.lower()))
    g = h.groupBy("host").agg(F.count(F.lit(1)).alias("products"))
    # One row per host of the brand: a small set, ranked in one window.
    return g.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("products"))).cast("bigint"))


def discovery_summary(worklist: DataFrame, hosts: DataFrame, top: int = 5) -> DataFrame:
    """Unique ids, ids with and without a page URL, brand hosts and the top hosts."""
    w = worklist.agg(
        F.count(F.lit(1)).alias("unique_products"),
        F.count("url").alias("with_url"),
        F.count_if(F.col("url").isNull()).alias("cart_only"),
    ).withColumn("_one", F.lit(1))
    n_hosts = hosts.agg(F.count(F.lit(1)).alias("hosts")).withColumn("_one", F.lit(1))
    # A top-k: each partition keeps `top` hosts, so only `top` rows are collected.
    best = hosts.orderBy(F.desc("products"), F.asc("host")).limit(top)
    top_hosts = best.agg(F.transform(
        F.sort_array(F.collect_list(F.struct((-F.col("products")).alias("k"), F.col("host")))),
        lambda s: s["host"]).alias("top_hosts")).withColumn("_one", F.lit(1))
    return (w.join(n_hosts, "_one").join(top_hosts, "_one")
            .select("unique_products", "with_url", "cart_only", "hosts", "top_hosts"))


def host_pools(spark: SparkSession, hosts: DataFrame, preferred: list[str], default_host: str,
               top_n: int = 10) -> DataFrame:
    """Primary pool (observed preferred hosts, else the default) and ranked fallback pool."""
    observed = hosts.select(F.lower(F.col("host")).alias("host"), "products")
    ranked = global_row_number(observed, [F.desc("products"), F.asc("host")], "_order")
    pref = spark.createDataFrame([(h.lower(), i) for i, h in enumerate(preferred)], "host string, _pref int")
    primary = ranked.join(F.broadcast(pref), "host").select(
        "host", F.row_number().over(Window.orderBy("_pref")).cast("bigint").alias("position"))
    has_primary = primary.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    default = spark.createDataFrame([(default_host.lower(),)], "host string").withColumn("_one", F.lit(1)).join(
        has_primary, "_one").filter(F.col("_n") == 0).select("host", F.lit(1).cast("bigint").alias("position"))
    primary = primary.unionByName(default)
    fallback = ranked.join(primary.select("host"), "host", "left_anti")
    fallback = fallback.select("host", F.row_number().over(Window.orderBy("_order")).cast("bigint").alias("position"))
    fallback = fallback.filter(F.col("position") <= top_n)
    return (primary.select("host", F.lit("primary").alias("pool"), "position")
            .unionByName(fallback.select("host", F.lit("fallback").alias("pool"), "position")))


def finished_products(log: DataFrame) -> DataFrame:
    """Product ids with a terminal fetch outcome: a success or a not-found."""
    return log.filter(F.col("success") | (F.col("error") == "not_found")).select("product_id").distinct()


def pending_products(worklist: DataFrame, log: DataFrame, limit: int | None = None) -> DataFrame:
    """Worklist products without a terminal outcome, most referenced first."""
    pending = worklist.join(finished_products(log), "product_id", "left_anti").select("product_id", "event_count")
    ranked = global_row_number(pending, [F.desc("event_count"), F.asc("product_id")], "rank")
    if limit is not None:
        ranked = ranked.filter(F.col("rank") <= limit)
    return ranked


def fetch_plan(pending: DataFrame, pools: DataFrame, log: DataFrame, retries: int = 2) -> DataFrame:
    """Next fetch URL per pending product within the attempt limit.

    The pools are bounded by their parameters (preferred hosts and top_n),
    so they are broadcast; each product's history is one aggregate row.
    """
    pools_b = F.broadcast(pools)
    sizes = pools.groupBy("pool").agg(F.count(F.lit(1)).alias("_size"))
    fb_size = sizes.filter(F.col("pool") == "fallback").select(F.col("_size").alias("_fb_size"))
    pr_size = sizes.filter(F.col("pool") == "primary").select(F.col("_size").alias("_pr_size"))
    hist = log.join(pools_b.select("host", F.col("pool").alias("_used_pool")), "host", "left")
    per = hist.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.max_by(F.struct(F.col("error").alias("error"), F.col("_used_pool").alias("pool")), F.col("crawled_at")).alias("_last"),
        F.bool_or(F.coalesce(F.col("_used_pool") == "fallback", F.lit(False))).alias("_used_fallback"),
    )
    p = (pending.join(per, "product_id", "left")
         .withColumn("_one", F.lit(1))
         .join(F.broadcast(fb_size.withColumn("_one", F.lit(1))), "_one", "left")
         .join(F.broadcast(pr_size.withColumn("_one", F.lit(1))), "_one", "left"))
    attempts = F.coalesce(F.col("_attempts"), F.lit(0))
    fb_ok = F.coalesce(F.col("_fb_size"), F.lit(0)) > 0
    wants_fb = (((F.col("_last.error") == "not_found") & (F.col("_last.pool") == "primary"))
                | F.coalesce(F.col("_used_fallback"), F.lit(False)))
    pool = (F.when(wants_fb & fb_ok, "fallback")
            .when(F.coalesce(F.col("_pr_size"), F.lit(0)) == 0, "fallback")
            .otherwise("primary"))
    p = p.filter(attempts < retries + 2).select(
        "product_id", (attempts + 1).cast("bigint").alias("attempt"), pool.alias("pool"),
        F.coalesce(F.col("_fb_size"), F.lit(0)).alias("_fb"), F.coalesce(F.col("_pr_size"), F.lit(0)).alias("_pr"),
    )
    size = F.when(F.col("pool") == "fallback", F.col("_fb")).otherwise(F.col("_pr"))
    p = p.withColumn("_pos", F.pmod(F.xxhash64("product_id", "attempt"), size) + 1)
    chosen = p.join(pools_b.select(F.col("pool").alias("_pool"), F.col("position").alias("_pos2"), "host"),
                    (p["pool"] == F.col("_pool")) & (p["_pos"] == F.col("_pos2")), "left")
    return chosen.select(
        "product_id", "attempt", "pool", "host",
        F.concat(F.lit("https://"), F.col("host"), F.lit(PRODUCT_URL_PATH), F.col("product_id")).alias("url"),
    )


def all_product_refs(events: DataFrame) -> DataFrame:
    """Product references from pages, all carts and recommendations, with their sources."""
    rec = F.try_variant_get(F.expr("try_parse_json(payload)"), "$.recommendation_product_id", "string")
    refs = (
        page_refs(events).select("product_id", F.lit("page").alias("source"))
        .unionByName(cart_refs(events).select("product_id", F.lit("success_cart").alias("source")))
        .unionByName(cart_refs(events, OTHER_CART_TYPES).select("product_id", F.lit("cart").alias("source")))
        .unionByName(events.select(_clean_id(rec).alias("product_id"), F.lit("recommendation").alias("source"))
                     .filter(F.col("product_id").isNotNull()))
    )
    return refs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("references"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )
