"""What people do in the shops: visits, the marketing behind orders, and one customer across devices."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetwork.functions.json_text import escape_halves, read_json, write_json
from facetwork.functions.keys import pseudonymize
from facetwork.functions.text import clean_string, trim_unicode
from facetwork.functions.timefn import epoch_seconds_to_timestamp
from facetwork.operators.components import connected_components
from facetwork.plans.staging import CHECKOUT_SUCCESS, personal_hashes

VISIT_STEPS = {"viewed": "view_product_detail", "added_to_cart": "add_to_cart_action", "checked_out": "checkout",
               "ordered": "checkout_success"}
PERSONAL_FIELDS = ("ip", "email_address", "user_id_db", "device_id")


def build_visits(events: DataFrame, salt: str, idle_seconds: int = 1800) -> DataFrame:
    """Visits per device: an event later than the idle limit after the one before starts a new visit.

    Events are first summed per device and second, so a device that never rests
    has at most as many rows to order as there are seconds.
    """
    device = clean_string(F.col("device_id"))
    once = events.select("event_id", device.alias("device"), F.unix_seconds(epoch_seconds_to_timestamp(F.col("time_stamp"))).alias("at"),
                         "collection").filter("device is not null and at is not null").dropDuplicates(["event_id"])
    seconds = once.groupBy("device", "at").agg(
        F.count("*").alias("events"), *[F.bool_or(F.coalesce(F.col("collection") == c, F.lit(False))).alias(name) for name, c in VISIT_STEPS.items()])
    w = Window.partitionBy("device").orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(w) > idle_seconds, F.lit(True)).cast("int")
    visits = seconds.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(w)).groupBy("device", "visit").agg(
        F.timestamp_seconds(F.min("at")).alias("started_at"), F.timestamp_seconds(F.max("at")).alias("ended_at"),
        F.sum("events").alias("events"), *[F.bool_or(name).alias(name) for name in VISIT_STEPS])
    return visits.select(pseudonymize(F.concat(F.lit("device:"), F.col("device")), salt).alias("device_hash"),
                         "started_at", "ended_at", "events", *VISIT_STEPS)


def _payload_text(name: str) -> Column:
    """A top-level payload field that is text and not blank, trimmed."""
    value = F.try_variant_get(F.try_parse_json("payload"), f"$.{name}", "variant")
    text = trim_unicode(F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")))
    return F.when(text != "", text)


def credited_touches(events: DataFrame, orders: DataFrame) -> DataFrame:
    """(order_id, utm_source, utm_medium): the last marketing touch on the order's device at or before the order."""
    placed = _orders_with_device(events, orders.select("order_id", "source_event_id", "order_time"))
    touches = events.select("device_id", epoch_seconds_to_timestamp(F.col("time_stamp")).alias("at"), "event_id",
                            F.struct(_payload_text("utm_source").alias("utm_source"), _payload_text("utm_medium").alias("utm_medium")).alias("touch")) \
        .filter("touch.utm_source is not null and at is not null") \
        .groupBy("device_id", "at").agg(F.max_by("touch", "event_id").alias("touch"))
    touches = touches.join(placed.select("device_id").distinct(), "device_id", "left_semi")
    timed = placed.filter("order_time is not null")
    line = touches.select("device_id", "at", "touch", F.lit(None).cast("string").alias("order_id")).unionByName(
        timed.select("device_id", F.col("order_time").alias("at"), F.lit(None).cast(touches.schema["touch"].dataType).alias("touch"), "order_id"))
    before = Window.partitionBy("device_id").orderBy("at", F.col("order_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = line.withColumn("last", F.last("touch", ignorenulls=True).over(before)).filter("order_id is not null")
    return found.select("order_id", "last.utm_source", "last.utm_medium").unionByName(
        placed.filter("order_time is null").select("order_id", *[F.lit(None).cast("string").alias(c) for c in ("utm_source", "utm_medium")]))


def marketing_revenue(credited: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders, lines and USD revenue per credited source and medium."""
    per_order = fact.groupBy("order_id").agg(F.count("*").alias("lines"), F.sum("line_amount_usd").alias("usd"))
    return credited.join(per_order, "order_id", "left").groupBy("utm_source", "utm_medium").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("usd"), F.lit(0)).cast("decimal(38,2)").alias("revenue_usd"))


def _orders_with_device(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows that name their source event, with the device of that event."""
    source = events.filter(F.col("collection") == CHECKOUT_SUCCESS).select(F.col("event_id").alias("source_event_id"), "device_id").dropDuplicates(["source_event_id"])
    return orders.join(source, "source_event_id", "left")


def recommendation_sales(events: DataFrame, lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Clicks per recommended product, and later sales of that product on the clicking devices."""
    value = F.try_variant_get(F.try_parse_json("payload"), "$.recommendation_product_id", "variant")
    product = trim_unicode(F.when(F.schema_of_variant(value).isin("STRING", "BIGINT"), F.try_variant_get(value, "$", "string")))
    clicks = events.select("event_id", "device_id", product.alias("product_id"), epoch_seconds_to_timestamp(F.col("time_stamp")).alias("at")) \
        .filter("product_id != ''").dropDuplicates(["event_id"])
    # One row per product and device: the first click decides which orders follow one.
    by_device = clicks.groupBy("product_id", "device_id").agg(F.count("*").alias("clicks"), F.min("at").alias("first_click"))
    clicked = by_device.groupBy("product_id").agg(F.sum("clicks").alias("clicks"), F.count("device_id").alias("visitors"))
    sold = _orders_with_device(events, lines.select("order_id", "line_number", "product_id", "order_time", "source_event_id")) \
        .join(fact.select("order_id", "line_number", "order_qty", "line_amount_usd"), ["order_id", "line_number"]) \
        .join(by_device, ["product_id", "device_id"]).filter(F.col("first_click") <= F.col("order_time"))
    sales = sold.groupBy("product_id").agg(F.count_distinct("order_id").alias("orders"), F.sum("order_qty").alias("quantity"),
                                           F.sum("line_amount_usd").alias("usd"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return clicked.join(sales, "product_id", "left").select(
        "product_id", "clicks", "visitors", zero("orders").alias("orders"), zero("quantity").alias("quantity"),
        zero("usd").cast("decimal(38,2)").alias("revenue_usd"))


def resolve_customers(events: DataFrame, salt: str) -> DataFrame:
    """Every user and device identifier with its customer: all identifiers linked by events, over any chain."""
    named = lambda kind, c: pseudonymize(F.concat(F.lit(f"{kind}:"), clean_string(F.col(c))), salt)
    seen = events.groupBy("user_id_db", "device_id").count().select(
        named("user", "user_id_db").alias("a"), named("device", "device_id").alias("b")).checkpoint()
    kinds = seen.select(F.col("a").alias("identifier_hash"), F.lit("user").alias("kind")).union(
        seen.select("b", F.lit("device"))).filter("identifier_hash is not null").distinct()
    groups = connected_components(seen)
    customers = kinds.join(groups, F.col("identifier_hash") == F.col("node"), "left").select(
        "identifier_hash", "kind", F.coalesce("component", "identifier_hash").alias("customer_hash"))
    sizes = customers.groupBy("customer_hash").agg(F.count_if(F.col("kind") == "device").alias("devices"),
                                                  F.count_if(F.col("kind") == "user").alias("users"))
    return customers.join(sizes, "customer_hash").select("identifier_hash", "kind", "customer_hash", "devices", "users")


def _shareable(payload: str | None) -> str | None:
    """The document without personal fields at any depth; None unless it is one JSON object without repeated keys."""
    try:
        document = read_json(payload, lambda fields: {name: value for name, value in fields if name not in PERSONAL_FIELDS})
        return escape_halves(write_json(document)) if isinstance(document, dict) else None
    except (ValueError, RecursionError):
        return None


def share_events(events: DataFrame, salt: str) -> DataFrame:
    """All events once each, with people only as salted hashes."""
    kept = ["event_id", "collection", "time_stamp", "local_time", "user_agent", "resolution", "store_id", "current_url",
            "referrer_url", "product_id", "viewing_product_id", "order_id", "collect_id"]
    hashed = events.dropDuplicates(["event_id"]).select(*kept, *personal_hashes(salt), "payload")

    def run(batches):
        for pdf in batches:
            pdf["payload"] = pd.Series([_shareable(p) for p in pdf["payload"]], dtype=object)
            yield pdf

    return hashed.mapInPandas(run, hashed.schema)


def daily_rates(rates: DataFrame, last_day: DataFrame) -> DataFrame:
    """The rate that holds on every day: per currency, from its first published date to the one-row `last_day`."""
    latest = rates.select(F.upper(trim_unicode(F.col("currency_code"))).alias("currency_code"), "rate_date", "published_at", "usd_per_unit") \
        .groupBy("currency_code", "rate_date").agg(F.max(F.struct("published_at", "usd_per_unit"))["usd_per_unit"].alias("usd_per_unit"))
    following = F.lead("rate_date").over(Window.partitionBy("currency_code").orderBy("rate_date"))
    held = latest.withColumn("until", F.date_sub(following, 1)).crossJoin(F.broadcast(last_day))
    until = F.greatest(F.coalesce("until", "last_day", "rate_date"), F.col("rate_date"))
    return held.select("currency_code", F.explode(F.sequence("rate_date", until)).alias("day"), "rate_date", "usd_per_unit")


def sales_at_daily_rates(lines: DataFrame, daily: DataFrame) -> DataFrame:
    """Every order line in USD at the rate of its order day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("order_time") / 86400).cast("int"))
    dated = lines.select("order_id", "line_number", "currency_code", day.alias("order_date"), "line_amount_local")
    rate = daily.select(F.col("currency_code").alias("_code"), F.col("day"), "rate_date", "usd_per_unit")
    return dated.join(rate, (F.col("currency_code") == F.col("_code")) & (F.col("order_date") == F.col("day")), "left").select(
        "order_id", "line_number", "currency_code", "order_date", "rate_date", "usd_per_unit", "line_amount_local",
        F.round(F.col("line_amount_local") * F.col("usd_per_unit"), 2).cast("decimal(38,2)").alias("line_amount_usd"))
