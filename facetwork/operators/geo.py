"""IP geolocation: count events per IP, classify addresses, range lookup, coverage.

Addresses are texts of 32 hex digits, IPv4 in its IPv4-mapped form, so one sweep
over sorted addresses and ranges locates both families.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetwork.functions.ipaddr import ip_status, ip_to_address
from facetwork.functions.text import trim_unicode
from facetwork.operators.ranges import locate_in_ranges

STATUSES = ("INVALID", "NON_GLOBAL", "NOT_FOUND", "FOUND")
GEO_COVERAGE_TARGET = 0.8


def ip_event_counts(events: DataFrame) -> DataFrame:
    """Events per distinct IP text (not trimmed), dropping NULL and ''.

    Aggregated map-side first, so a crawler IP holding a large share of the
    events is reduced inside each task before the shuffle.
    """
    return (events.filter(F.col("ip").isNotNull() & (F.col("ip") != ""))
            .groupBy("ip").agg(F.count(F.lit(1)).alias("event_count")))


def classify_ips(ips: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add `address` (32 hex digits, NULL when unreadable) and `ip_status`."""
    addr = ip_to_address(F.col(ip_col))
    return ips.withColumn("address", addr).withColumn("ip_status", ip_status(F.col("address")))


def locate_addresses(ips: DataFrame, ranges: DataFrame, address_col: str = "address",
                     eligible: Column | None = None) -> DataFrame:
    """Add `loc`: the location fields of the range that holds each row's address.

    NULL when no range holds the address, the address is NULL, or `eligible` is
    not true.
    """
    address = F.col(address_col)
    places = ranges.select(
        F.lower("ip_from").alias("low"), F.lower("ip_to").alias("high"),
        F.struct("country_code", "country_name", "region_name", "city_name", F.col("latitude").cast("double").alias("latitude"),
                 F.col("longitude").cast("double").alias("longitude")).alias("value"))
    return locate_in_ranges(ips, address if eligible is None else F.when(eligible, address), places, "loc")


def _blank_dash_null(c: Column) -> Column:
    t = trim_unicode(c)
    return F.when(t.isin("", "-"), F.lit(None).cast("string")).otherwise(c)


IP_LOCATION_COLUMNS = (
    "ip", "country_code", "country_name", "region_name", "city_name", "latitude", "longitude",
    "event_count", "geo_status",
)


def geolocate_ips(ip_counts: DataFrame, ranges: DataFrame) -> DataFrame:
    """IP location table: one row per IP with location, event count and status.

    INVALID: unreadable; NON_GLOBAL: special-purpose address; NOT_FOUND: no
    range, or its country is empty, '-' or contains INVALID; FOUND otherwise.
    Location columns are NULL unless FOUND.
    """
    c = classify_ips(ip_counts)
    # Events are counted and addresses parsed once: the lookup stores both before it sweeps over global addresses.
    located = locate_addresses(c, ranges, eligible=F.col("ip_status") == "GLOBAL")
    cc = trim_unicode(F.col("loc.country_code"))
    found = F.col("loc").isNotNull() & cc.isNotNull() & ~cc.isin("", "-") & ~F.upper(cc).contains("INVALID")
    allrows = located.withColumn(
        "geo_status",
        F.when(F.col("ip_status") != "GLOBAL", F.col("ip_status")).when(found, "FOUND").otherwise("NOT_FOUND"))
    is_found = F.col("geo_status") == "FOUND"
    return allrows.select(
        "ip",
        F.when(is_found, F.col("loc.country_code")).alias("country_code"),
        F.when(is_found, F.col("loc.country_name")).alias("country_name"),
        F.when(is_found, _blank_dash_null(F.col("loc.region_name"))).alias("region_name"),
        F.when(is_found, _blank_dash_null(F.col("loc.city_name"))).alias("city_name"),
        F.when(is_found, F.col("loc.latitude")).alias("latitude"),
        F.when(is_found, F.col("loc.longitude")).alias("longitude"),
        F.col("event_count").cast("bigint").alias("event_count"),
        "geo_status",
    )


def enrich_ip_locations(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Locate every distinct event IP: counts first (G1), then one lookup per IP."""
    return geolocate_ips(ip_event_counts(events), ranges)


def geo_coverage(ip_locations: DataFrame, events: DataFrame, target: float = GEO_COVERAGE_TARGET) -> DataFrame:
    """IPs and events per lookup status, their shares, and the 80% target flag.

    The event share divides by all events, including those without an IP;
    `meets_target` tells whether a status's event share reaches the target
    (the FOUND row answers whether located events reach it).  The event total
    travels as one extra row and is spread over the (at most four) status
    rows by a window, so no join is needed.
    """
    per = ip_locations.groupBy("geo_status").agg(
        F.count(F.lit(1)).alias("ips"), F.sum("event_count").cast("bigint").alias("events")
    ).withColumn("_all_events", F.lit(None).cast("bigint"))
    total = events.agg(F.count(F.lit(1)).alias("_all_events")).select(
        F.lit(None).cast("string").alias("geo_status"), F.lit(None).cast("bigint").alias("ips"),
        F.lit(None).cast("bigint").alias("events"), "_all_events")
    w = Window.partitionBy()
    both = per.unionByName(total).select(
        "geo_status", "ips", "events",
        F.max("_all_events").over(w).alias("_all"), F.sum("ips").over(w).alias("_all_ips"),
        F.col("_all_events").isNotNull().alias("_is_total"))
    share = F.when(F.col("_all") > 0, F.col("events") / F.col("_all"))
    return both.filter(~F.col("_is_total")).select(
        "geo_status", "ips", "events",
        (F.col("ips") / F.col("_all_ips")).alias("ip_share"),
        share.alias("event_share"),
        F.coalesce(share >= target, F.lit(False)).alias("meets_target"),
    )
