"""Staging: typed, cleaned, deduplicated and pseudonymised views of the raw layer.

Every "keep one row per key" step is an aggregate (``min_by``/``max_by`` over a
struct of all columns) rather than a window: Spark combines it map-side, so a
hot key (one order id, product id or IP holding a large share of the rows) is
reduced inside each task before the shuffle instead of landing whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwork.functions.categories import category_group
from facetwork.functions.keys import pseudonymize
from facetwork.functions.prices import money, parse_price
from facetwork.functions.text import (
    INTEGER_TEXT, clean_string, normalize_id, number_or_null, round_half_away_to_long, strip_zero_fraction,
    trim_unicode,
)
from facetwork.functions.timefn import epoch_seconds_to_timestamp, utc_text_to_timestamp
from facetwork.functions.web import TEST_STORE_PATTERN, is_test_store, store_domain

CHECKOUT_SUCCESS = "checkout_success"

STG_CHECKOUT_ORDER_COLUMNS = (
    "source_event_id", "order_id", "order_time", "store_id", "store_domain", "customer_id_hash",
    "is_registered", "email_hash", "ip_hash", "user_agent", "resolution", "payload",
)


def keep_first(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per `key`: the row whose `order` struct is smallest.

    Rows that tie are told apart by a hash of all their columns, so the pick
    does not depend on how rows are spread or on which were compared before.
    Implemented as a partial-aggregating ``min_by`` so each task reduces its
    own rows per key before the shuffle (skew-safe top-1 per key).
    """
    others = [c for c in df.columns if c not in key]
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*order, F.xxhash64(*sorted(others))))
    return df.groupBy(*key).agg(picked.alias("_row")).select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])


def personal_hashes(salt: str) -> list[Column]:
    """customer_id_hash, is_registered, email_hash and ip_hash of an event."""
    user, device = clean_string(F.col("user_id_db")), clean_string(F.col("device_id"))
    return [
        F.when(user.isNotNull(), pseudonymize(F.concat(F.lit("user:"), user), salt))
        .when(device.isNotNull(), pseudonymize(F.concat(F.lit("device:"), device), salt)).alias("customer_id_hash"),
        user.isNotNull().alias("is_registered"),
        pseudonymize(F.lower(clean_string(F.col("email_address"))), salt).alias("email_hash"),
        pseudonymize(clean_string(F.col("ip")), salt).alias("ip_hash"),
    ]


def stg_checkout_orders(raw_events: DataFrame, salt: str, test_store_pattern: str = TEST_STORE_PATTERN) -> DataFrame:
    """One row per real order from successful-checkout events.

    Keeps `checkout_success` rows, types and cleans them, hashes personal
    identifiers with `salt`, drops NULL order ids and test shops, then keeps
    the earliest event per order (NULL time first, then lowest event id).
    """
    ev = raw_events.filter(F.col("collection") == CHECKOUT_SUCCESS)
    typed = ev.select(
        F.col("event_id").alias("source_event_id"),
        normalize_id(F.col("order_id")).alias("order_id"),
        epoch_seconds_to_timestamp(F.col("time_stamp")).alias("order_time"),
        clean_string(F.col("store_id")).alias("store_id"),
        store_domain(F.col("current_url")).alias("store_domain"),
        *personal_hashes(salt),
        clean_string(F.col("user_agent")).alias("user_agent"),
        clean_string(F.col("resolution")).alias("resolution"),
        F.col("payload"),
    ).filter(
        F.col("order_id").isNotNull()
        & F.col("store_domain").isNotNull()
        & ~is_test_store(F.col("store_domain"), test_store_pattern)
    )
    return first_orders(typed)


def first_orders(orders: DataFrame) -> DataFrame:
    """The earliest event per order: NULL time first, then lowest event id."""
    first = keep_first(
        orders, ["order_id"],
        [F.col("order_time").isNotNull(), F.col("order_time"), F.col("source_event_id")],
    )
    return first.select(*STG_CHECKOUT_ORDER_COLUMNS)


_OPTION_TYPE = "array<struct<option_label:string,value_label:string>>"


def _pick_option(options: Column, label: str) -> Column:
    return F.get(F.filter(options, lambda o: o["option_label"] == label), 0)["value_label"]


def stg_order_lines(orders: DataFrame, store_currency: DataFrame) -> DataFrame:
    """One row per cart line of each staged order.

    Explodes the payload's `cart_products` (an empty, missing or non-array
    cart gives no line), parses quantities and local prices, computes line
    amounts from the unrounded price, attaches the shop's currency by store
    domain, and picks the chosen alloy and diamond options.
    """
    cart = F.expr("try_variant_get(try_parse_json(payload), '$.cart_products', 'array<variant>')")
    exploded = orders.select(
        *[c for c in orders.columns if c != "payload"],
        F.posexplode(cart).alias("_pos", "_item"),
    )
    item = F.col("_item")

    def field(name: str, typ: str = "string") -> Column:
        return F.try_variant_get(item, f"$.{name}", typ)

    price = parse_price(field("price"))
    qty = round_half_away_to_long(
        F.when(~F.isnan(field("amount", "double")), field("amount", "double"))
    )
    options = field("option", _OPTION_TYPE)
    lines = exploded.select(
        "order_id",
        (F.col("_pos") + 1).cast("bigint").alias("line_number"),
        "source_event_id", "order_time", "store_id", "store_domain", "customer_id_hash",
        "is_registered", "email_hash", "ip_hash", "user_agent", "resolution",
        strip_zero_fraction(field("product_id")).alias("product_id"),
        qty.alias("order_qty"),
        field("price").alias("price_raw"),
        money(price).alias("unit_price_local"),
        money(F.try_multiply(qty.cast("decimal(20,0)"), price)).alias("line_amount_local"),
        clean_string(field("currency")).alias("currency_symbol"),
        _pick_option(options, "alloy").alias("alloy_name"),
        _pick_option(options, "diamond").alias("diamond_name"),
    )
    seed = store_currency.select(
        F.col("store_domain").alias("_domain"), F.col("currency_code")
    ).dropDuplicates(["_domain"])
    joined = lines.join(seed, lines["store_domain"] == seed["_domain"], "left").drop("_domain")
    return joined.select(
        "order_id", "line_number", "source_event_id", "order_time", "store_id", "store_domain",
        "customer_id_hash", "is_registered", "email_hash", "ip_hash", "user_agent", "resolution",
        "product_id", "order_qty", "price_raw", "unit_price_local", "line_amount_local",
        "currency_symbol", "currency_code", "alloy_name", "diamond_name",
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """One cleaned row per crawled product id with its category group.

    Prefers a successful crawl, then the newest `crawled_at` (NULL last).
    """
    typed = raw_products.select(
        normalize_id(F.col("product_id")).alias("product_id"),
        clean_string(F.col("product_name")).alias("product_name"),
        clean_string(F.col("sku")).alias("sku"),
        clean_string(F.col("category")).alias("category_name"),
        clean_string(F.col("description")).alias("product_description"),
        clean_string(F.col("image_url")).alias("image_url"),
        clean_string(F.col("source_url")).alias("representative_url"),
        clean_string(F.col("host")).alias("representative_host"),
        F.coalesce(F.lower(F.trim(F.col("success"))) == "true", F.lit(False)).alias("is_crawl_success"),
        F.when(trim_unicode(F.col("http_status")).rlike(INTEGER_TEXT),
               trim_unicode(F.col("http_status")).try_cast("bigint")).alias("http_status"),
        utc_text_to_timestamp(F.col("crawled_at")).alias("crawled_at"),
    ).filter(F.col("product_id").isNotNull())
    typed = typed.withColumn("category_group_name", category_group(F.col("category_name")))
    return best_crawls(typed)


def best_crawls(products: DataFrame) -> DataFrame:
    """One crawl per product: a successful one if there is one, then the newest."""
    first = keep_first(
        products, ["product_id"],
        [~F.col("is_crawl_success"), F.col("crawled_at").isNull(), F.lit(0) - F.unix_micros(F.col("crawled_at")),
         # Equal crawls: a deterministic pick, so reruns choose the same row.
         F.col("product_name").isNotNull(), F.col("product_name"), F.col("category_name").isNotNull(),
         F.col("category_name"), F.col("sku").isNotNull(), F.col("sku"), F.col("representative_url").isNotNull(),
         F.col("representative_url")],
    )
    return first.select(
        "product_id", "product_name", "sku", "category_name", "category_group_name",
        "product_description", "image_url", "representative_url", "representative_host",
        "is_crawl_success", "http_status", "crawled_at",
    )


def stg_ip_locations(raw_ip_locations: DataFrame, salt: str) -> DataFrame:
    """One row per hashed IP with cleaned location fields, preferring a FOUND lookup."""
    typed = raw_ip_locations.filter(F.col("ip").isNotNull()).select(
        pseudonymize(trim_unicode(F.col("ip")), salt).alias("ip_hash"),
        F.upper(clean_string(F.col("country_code"))).alias("country_code"),
        clean_string(F.col("country_name")).alias("country_name"),
        clean_string(F.col("region_name")).alias("region_name"),
        clean_string(F.col("city_name")).alias("city_name"),
        number_or_null(F.col("latitude")).alias("latitude"),
        number_or_null(F.col("longitude")).alias("longitude"),
        F.col("geo_status"),
    )
    return best_lookups(typed)


def best_lookups(ip_locations: DataFrame) -> DataFrame:
    """One lookup per hashed IP: a FOUND one if there is one."""
    first = keep_first(
        ip_locations, ["ip_hash"],
        [F.coalesce(F.col("geo_status") != "FOUND", F.lit(True)),
         F.col("country_code").isNull(), F.col("country_code"), F.col("region_name"), F.col("city_name")],
    )
    return first.select(
        "ip_hash", "country_code", "country_name", "region_name", "city_name", "latitude",
        "longitude", "geo_status",
    )


def stg_exchange_rates(exchange_rates: DataFrame) -> DataFrame:
    """Clean the currency seed: upper-case trimmed codes, cleaned texts, exact rates."""
    return exchange_rates.filter(F.col("currency_code").isNotNull()).select(
        F.upper(trim_unicode(F.col("currency_code"))).alias("currency_code"),
        clean_string(F.col("currency_name")).alias("currency_name"),
        clean_string(F.col("currency_symbol")).alias("currency_symbol"),
        F.col("usd_per_unit").cast("decimal(18,9)").alias("usd_per_unit"),
    )
