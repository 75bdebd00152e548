"""Star schema: seven dimensions, the daily rate fact, the sales fact and the mart.

Dimension keys are hashes of natural keys (see functions.keys), so the facts
compute their foreign keys from their own columns instead of joining every
dimension.  Each dimension ends with one Unknown member keyed -1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwork.functions.devices import device_type, is_bot, screen_height, screen_width
from facetwork.functions.keys import UNKNOWN_KEY, joined_key, surrogate_key
from facetwork.functions.timefn import date_key, utc_date, utc_hour, year_month
from facetwork.sources.sizing import broadcast_if_small


def _unknown_row(df: DataFrame, values: dict) -> DataFrame:
    """One row with the schema of `df`: the given values, NULL elsewhere."""
    cols = []
    for f in df.schema.fields:
        v = values.get(f.name)
        cols.append(F.lit(v).cast(f.dataType).alias(f.name))
    return df.sparkSession.range(1).select(*cols)


def with_unknown(df: DataFrame, values: dict) -> DataFrame:
    return df.unionByName(_unknown_row(df, values))


def device_natural_key(dtype: Column, resolution: Column, bot: Column) -> Column:
    """'type|resolution|true or false' with a NULL resolution written as ''."""
    return joined_key(dtype, resolution, F.when(bot, "true").otherwise("false"))


def geo_natural_key(country: Column, region: Column, city: Column) -> Column:
    """'country|region|city' with NULL parts as ''; NULL when the country is NULL."""
    return F.when(country.isNotNull(), joined_key(country, region, city))


# ---------------------------------------------------------------- dimensions

def calendar_columns(d: Column) -> dict[str, Column]:
    """The calendar columns of a date by name: key yyyyMMdd, Monday = 1, ISO week, English names."""
    return {
        "date_key": date_key(d),
        "full_date": d,
        "day_of_month": F.dayofmonth(d).cast("bigint"),
        "day_of_week": (F.weekday(d) + 1).cast("bigint"),
        "day_name": F.date_format(d, "EEEE"),
        "week_of_year": F.weekofyear(d).cast("bigint"),
        "month_number": F.month(d).cast("bigint"),
        "month_name": F.date_format(d, "MMMM"),
        "year_month": year_month(d),
        "quarter_number": F.quarter(d).cast("bigint"),
        "quarter_name": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "year": F.year(d).cast("bigint"),
        "is_weekend": F.weekday(d) >= 5,
    }


def calendar_attributes(d: Column) -> list[Column]:
    return [c.alias(name) for name, c in calendar_columns(d).items()]


UNKNOWN_DATE = {
    "date_key": UNKNOWN_KEY, "day_name": "Unknown", "month_name": "Unknown",
    "year_month": "Unknown", "quarter_name": "Unknown", "is_weekend": False, "is_unknown": True,
}


def dim_date(orders: DataFrame) -> DataFrame:
    """Every day of the calendar years in which orders fall, plus Unknown.

    The order-year bounds are a one-row aggregate; the days are generated
    from it with `sequence`, so no table is scanned twice.
    """
    bounds = orders.filter(F.col("order_time").isNotNull()).agg(
        F.min(F.year(utc_date(F.col("order_time")))).alias("y0"),
        F.max(F.year(utc_date(F.col("order_time")))).alias("y1"),
    )
    days = bounds.filter(F.col("y0").isNotNull()).select(
        F.explode(F.sequence(F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(31)))).alias("d")
    )
    real = days.select(*calendar_attributes(F.col("d")), F.lit(False).alias("is_unknown"))
    return with_unknown(real, UNKNOWN_DATE)


def dim_store(orders: DataFrame, store_currency: DataFrame) -> DataFrame:
    """One row per store id with its most-ordered domain, market and currency."""
    per_domain = orders.filter(F.col("store_id").isNotNull()).groupBy("store_id", "store_domain").count()
    main = per_domain.groupBy("store_id").agg(
        F.min_by("store_domain", F.struct(-F.col("count"), F.col("store_domain"))).alias("store_domain")
    )
    seed = broadcast_if_small(
        store_currency.select(F.col("store_domain").alias("_d"), "market_country_code", "currency_code")
        .dropDuplicates(["_d"])
    )
    real = main.join(seed, main["store_domain"] == seed["_d"], "left").select(
        surrogate_key(F.col("store_id")).alias("store_key"),
        "store_id", "store_domain", "market_country_code", "currency_code",
        F.lit(False).alias("is_unknown"),
    )
    return with_unknown(real, {"store_key": UNKNOWN_KEY, "store_domain": "Unknown", "is_unknown": True})


def dim_geo(ip_locations: DataFrame) -> DataFrame:
    """One row per located (country, region, city) across all IP lookups."""
    located = ip_locations.filter(F.col("country_code").isNotNull())
    g = located.groupBy("country_code", "region_name", "city_name").agg(
        F.min("country_name").alias("country_name")
    )
    real = g.select(
        surrogate_key(geo_natural_key(F.col("country_code"), F.col("region_name"), F.col("city_name"))).alias("geo_key"),
        "country_code", "country_name", "region_name", "city_name",
        F.when(F.col("city_name").isNotNull(), "city")
        .when(F.col("region_name").isNotNull(), "region")
        .otherwise("country").alias("geo_level"),
        F.lit(False).alias("is_unknown"),
    )
    return with_unknown(real, {
        "geo_key": UNKNOWN_KEY, "country_name": "Unknown", "geo_level": "unknown", "is_unknown": True,
    })


def dim_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every ordered product, enriched only from successful crawls."""
    ordered = lines.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    crawled = products.filter(F.col("is_crawl_success")).select(
        F.col("product_id").alias("_pid"), "product_name", "category_name", "category_group_name",
        "product_description", "image_url", "representative_url", "representative_host",
    )
    j = ordered.join(crawled, ordered["product_id"] == crawled["_pid"], "left")
    real = j.select(
        surrogate_key(F.col("product_id")).alias("product_key"),
        "product_id",
        F.coalesce("product_name", F.lit("Unknown")).alias("product_name"),
        "category_name",
        F.coalesce("category_group_name", F.lit("Unknown")).alias("category_group_name"),
        "product_description", "image_url", "representative_url", "representative_host",
        F.when(F.col("_pid").isNotNull(), 1).otherwise(0).cast("bigint").alias("source_url_count"),
        F.lit(False).alias("is_unknown"),
    )
    return with_unknown(real, {
        "product_key": UNKNOWN_KEY, "product_name": "Unknown", "category_group_name": "Unknown",
        "source_url_count": 0, "is_unknown": True,
    })


def dim_device(orders: DataFrame) -> DataFrame:
    """One row per device type, resolution and bot flag seen on orders."""
    d = orders.select(
        device_type(F.col("user_agent")).alias("device_type"),
        F.col("resolution").alias("resolution_name"),
        is_bot(F.col("user_agent")).alias("is_bot"),
    ).distinct()
    real = d.select(
        surrogate_key(device_natural_key(F.col("device_type"), F.col("resolution_name"), F.col("is_bot"))).alias("device_key"),
        "device_type", "resolution_name",
        screen_width(F.col("resolution_name")).alias("screen_width"),
        screen_height(F.col("resolution_name")).alias("screen_height"),
        "is_bot",
        F.lit(False).alias("is_unknown"),
    )
    return with_unknown(real, {"device_key": UNKNOWN_KEY, "device_type": "Unknown", "is_bot": False, "is_unknown": True})


def dim_customer(orders: DataFrame) -> DataFrame:
    """One row per pseudonymous customer; Registered if any order was."""
    c = orders.filter(F.col("customer_id_hash").isNotNull()).groupBy("customer_id_hash").agg(
        F.bool_or("is_registered").alias("is_registered")
    )
    real = c.select(
        surrogate_key(F.col("customer_id_hash")).alias("customer_key"),
        "customer_id_hash",
        F.when(F.col("is_registered"), "Registered").otherwise("Guest").alias("customer_type"),
        "is_registered",
    )
    return with_unknown(real, {"customer_key": UNKNOWN_KEY, "customer_type": "Unknown", "is_registered": False})


def dim_currency(rates: DataFrame) -> DataFrame:
    """One row per seed currency with name and symbol."""
    real = rates.select(
        surrogate_key(F.col("currency_code")).alias("currency_key"),
        "currency_code", "currency_name", "currency_symbol",
        F.lit(False).alias("is_unknown"),
    )
    return with_unknown(real, {"currency_key": UNKNOWN_KEY, "currency_name": "Unknown", "is_unknown": True})


# ---------------------------------------------------------------- facts

def fact_exchange_rate_usd(dates: DataFrame, rates: DataFrame) -> DataFrame:
    """USD rate of every seed currency on every real calendar day.

    The seed has no date column, so each currency has one rate on all days.
    Each (small, size-checked) seed row is expanded over the calendar's
    bounds with `sequence`; no pairwise join of two data-sized tables occurs.
    """
    span = dates.filter(~F.col("is_unknown")).agg(
        F.min("full_date").alias("d0"), F.max("full_date").alias("d1")
    ).filter(F.col("d0").isNotNull()).withColumn("_one", F.lit(1))
    # The calendar bounds are a single row: attach them to each seed row by a constant key.
    seed = broadcast_if_small(rates.withColumn("_one", F.lit(1)))
    per_currency = seed.join(span, "_one", "inner")
    days = per_currency.select(
        "currency_code", "usd_per_unit",
        F.explode(F.sequence("d0", "d1")).alias("d"),
    )
    return days.select(
        surrogate_key(F.concat_ws("-", date_key(F.col("d")).cast("string"), F.col("currency_code"))).alias("exchange_rate_key"),
        date_key(F.col("d")).alias("date_key"),
        surrogate_key(F.col("currency_code")).alias("currency_key"),
        "currency_code",
        F.col("usd_per_unit").cast("decimal(18,9)").alias("exchange_rate_to_usd"),
    )


FACT_COLUMNS = (
    "sales_order_detail_key", "order_id", "line_number", "store_key", "product_key", "geo_key",
    "device_key", "date_key", "customer_key", "currency_key", "order_qty", "unit_price_local",
    "line_amount_local", "line_amount_usd", "currency_code", "order_time", "source_event_id",
)


def fact_sales_order_detail(lines: DataFrame, ip_locations: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per order line with seven dimension keys and local and USD amounts.

    The location comes by `ip_hash`.  `rates` is either a daily table
    (date_key, currency_code, exchange_rate_to_usd) or the currency seed
    (currency_code, usd_per_unit), whose one rate holds on every calendar day;
    the calendar spans every order date by construction, so a line with an
    order time takes its currency's seed rate directly, without building the
    calendar.  A (day, currency) with several rates takes the smallest, so
    lines are never multiplied.  Both lookups are left joins: no line is lost.
    """
    loc = ip_locations.select(
        F.col("ip_hash").alias("_ip_hash"),
        geo_natural_key(F.col("country_code"), F.col("region_name"), F.col("city_name")).alias("_geo_nk"),
    )
    d = lines.withColumn("_date_key", date_key(utc_date(F.col("order_time"))))
    d = d.join(loc, d["ip_hash"] == loc["_ip_hash"], "left")
    if "date_key" in rates.columns:
        rate = rates.groupBy(F.col("date_key").alias("_rate_date"), F.col("currency_code").alias("_rate_ccy")).agg(
            F.min("exchange_rate_to_usd").alias("_rate"))
        on = (d["_date_key"] == rate["_rate_date"]) & (d["currency_code"] == rate["_rate_ccy"])
    else:
        rate = broadcast_if_small(rates.groupBy(F.col("currency_code").alias("_rate_ccy")).agg(
            F.min("usd_per_unit").alias("_rate")))
        on = (d["_date_key"] != UNKNOWN_KEY) & (d["currency_code"] == rate["_rate_ccy"])
    d = d.join(rate, on, "left")
    bot = is_bot(F.col("user_agent"))
    return d.select(
        surrogate_key(F.concat_ws("-", F.col("order_id"), F.col("line_number").cast("string"))).alias("sales_order_detail_key"),
        "order_id", "line_number",
        surrogate_key(F.col("store_id")).alias("store_key"),
        surrogate_key(F.col("product_id")).alias("product_key"),
        surrogate_key(F.col("_geo_nk")).alias("geo_key"),
        surrogate_key(device_natural_key(device_type(F.col("user_agent")), F.col("resolution"), bot)).alias("device_key"),
        F.col("_date_key").alias("date_key"),
        surrogate_key(F.col("customer_id_hash")).alias("customer_key"),
        surrogate_key(F.col("currency_code")).alias("currency_key"),
        "order_qty", "unit_price_local", "line_amount_local",
        F.round(F.col("line_amount_local") * F.col("_rate"), 2).try_cast("decimal(18,2)").alias("line_amount_usd"),
        "currency_code", "order_time", "source_event_id",
    )


MART_COLUMNS = (
    "sales_order_detail_key", "order_id", "line_number", "order_date", "year_month", "year",
    "quarter_name", "month_number", "month_name", "week_of_year", "day_of_week", "day_name",
    "is_weekend", "order_hour_utc", "country_code", "country_name", "region_name", "city_name",
    "store_id", "store_domain", "market_country_code", "product_id", "product_name",
    "category_name", "category_group_name", "customer_key", "customer_type", "device_type",
    "is_bot", "order_qty", "unit_price_local", "line_amount_local", "currency_code",
    "currency_name", "line_amount_usd",
)


def _dim(df: DataFrame, key: str, cols: dict[str, str], one_per_key: bool = False) -> DataFrame:
    """A dimension's key and columns under private names for joining.

    Dimensions grouped by their natural key hold one row per key already.
    The currency dimension keeps the seed's rows as they are, so there one
    row per key is picked (deterministically) and fact rows are never
    multiplied.
    """
    if not one_per_key:
        return df.select(F.col(key).alias(f"_k_{key}"), *[F.col(src).alias(dst) for src, dst in cols.items()])
    picked = df.groupBy(F.col(key).alias(f"_k_{key}")).agg(
        F.min(F.struct(*[F.col(src).alias(dst) for src, dst in cols.items()])).alias("_d"))
    return picked.select(f"_k_{key}", *[F.col(f"_d.{dst}").alias(dst) for dst in cols.values()])


def mart_sales(fact: DataFrame, geo: DataFrame, stores: DataFrame, products: DataFrame,
               customers: DataFrame, devices: DataFrame, currencies: DataFrame) -> DataFrame:
    """The sales fact joined to its dimensions, plus the UTC order hour.

    Calendar columns are computed from the order date with the same
    expressions that build dim_date (a date's calendar row is a pure function
    of the date; a fact without an order time gets the Unknown row's values),
    so the calendar is never rebuilt.  The other dimensions are left-joined
    by key; adaptive execution broadcasts the small ones at run time.
    """
    cal = calendar_columns(utc_date(F.col("order_time")))
    mart_names = {"full_date": "order_date", "year_month": "year_month", "year": "year",
                  "quarter_name": "quarter_name", "month_number": "month_number", "month_name": "month_name",
                  "week_of_year": "week_of_year", "day_of_week": "day_of_week", "day_name": "day_name",
                  "is_weekend": "is_weekend"}
    date_cols = [
        F.when(F.col("order_time").isNotNull(), cal[src]).otherwise(F.lit(UNKNOWN_DATE.get(src))).alias(dst)
        for src, dst in mart_names.items()
    ]
    m = fact.select("*", *date_cols, utc_hour(F.col("order_time")).alias("order_hour_utc"))
    joins = [
        ("geo_key", _dim(geo, "geo_key", {
            "country_code": "country_code", "country_name": "country_name",
            "region_name": "region_name", "city_name": "city_name"})),
        ("store_key", _dim(stores, "store_key", {
            "store_id": "store_id", "store_domain": "store_domain", "market_country_code": "market_country_code"})),
        ("product_key", _dim(products, "product_key", {
            "product_id": "product_id", "product_name": "product_name", "category_name": "category_name",
            "category_group_name": "category_group_name"})),
        ("customer_key", _dim(customers, "customer_key", {
            "customer_key": "_dim_customer_key", "customer_type": "customer_type"})),
        ("device_key", _dim(devices, "device_key", {"device_type": "device_type", "is_bot": "is_bot"})),
        ("currency_key", _dim(currencies, "currency_key", {"currency_name": "currency_name"}, one_per_key=True)),
    ]
    m = m.withColumnRenamed("currency_code", "_fact_currency_code")
    for key, dim in joins:
        m = m.join(dim, m[key] == dim[f"_k_{key}"], "left").drop(f"_k_{key}")
    m = m.drop("customer_key").withColumnRenamed("_dim_customer_key", "customer_key")
    m = m.withColumnRenamed("_fact_currency_code", "currency_code")
    return m.select(*MART_COLUMNS)
