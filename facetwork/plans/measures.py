"""Dashboard measures over the sales mart.

Revenue is the sum of USD line amounts (NULL ignored, 0.00 when none), orders
and customers are distinct counts, lines are mart rows.  Local amounts are
only ever summed within one currency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _revenue(col: str = "line_amount_usd") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(38,2)").alias("revenue_usd")


def _measures() -> list[Column]:
    return [
        _revenue(),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_key").alias("customers"),
    ]


def revenue_kpis(mart: DataFrame) -> DataFrame:
    """Revenue, orders, lines and customers over the whole mart (one row)."""
    return mart.agg(*_measures()).select("revenue_usd", "orders", "lines", "customers")


GEO_LEVELS = {
    "country": ("country_code",),
    "region": ("country_code", "region_name"),
    "city": ("country_code", "region_name", "city_name"),
    "store": ("store_domain",),
}
_GEO_OUTPUT = ("country_code", "region_name", "city_name", "store_domain")


def revenue_by_geo(mart: DataFrame, levels=None) -> DataFrame:
    """The measures by country, region, city or store domain.

    Several levels are computed in one pass with grouping sets (one scan, one
    shuffle); columns outside a row's level are NULL.
    """
    levels = list(levels or GEO_LEVELS)
    sets = [[F.col(c) for c in GEO_LEVELS[lv]] for lv in levels]
    g = mart.groupingSets(sets, *[F.col(c) for c in _GEO_OUTPUT]).agg(
        *_measures(), F.grouping_id(*[F.col(c) for c in _GEO_OUTPUT]).alias("_gid")
    )
    level = None
    for lv in levels:
        gid = sum(1 << (len(_GEO_OUTPUT) - 1 - i) for i, c in enumerate(_GEO_OUTPUT) if c not in GEO_LEVELS[lv])
        cond = F.col("_gid") == gid
        level = F.when(cond, lv) if level is None else level.when(cond, lv)
    return g.select(level.alias("level"), *_GEO_OUTPUT, "revenue_usd", "orders", "lines", "customers")


def _period(grain: str) -> Column:
    if grain == "day":
        return F.date_format("order_date", "yyyy-MM-dd")
    if grain == "week":
        iso_year = F.year(F.date_add(F.col("order_date"), 3 - F.weekday("order_date")))
        return F.when(
            F.col("order_date").isNotNull(),
            F.format_string("%04d-W%02d", iso_year, F.col("week_of_year").cast("int")),
        )
    if grain == "month":
        return F.when(F.col("order_date").isNotNull(), F.col("year_month"))
    if grain == "weekday":
        return F.col("day_of_week").cast("string")
    if grain == "hour":
        return F.lpad(F.col("order_hour_utc").cast("string"), 2, "0")
    raise ValueError(f"unknown grain {grain!r}")


TIME_GRAINS = ("day", "week", "month", "weekday", "hour")


def revenue_by_time(mart: DataFrame, grains=None) -> DataFrame:
    """The measures by day, ISO week, month, weekday or UTC hour.

    All requested grains come from one scan: each mart row is expanded into
    one (grain, period) pair per grain before a single aggregation.
    """
    grains = list(grains or TIME_GRAINS)
    pairs = F.array(*[F.struct(F.lit(g).alias("grain"), _period(g).alias("period")) for g in grains])
    x = mart.select(
        F.explode(pairs).alias("_p"), "line_amount_usd", "order_id", "customer_key"
    ).select("_p.grain", "_p.period", "line_amount_usd", "order_id", "customer_key")
    return x.groupBy("grain", "period").agg(*_measures()).select(
        "grain", "period", "revenue_usd", "orders", "lines", "customers"
    )


def revenue_by_product(mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Top products by USD revenue within each category group, with quantity sold."""
    g = mart.groupBy("category_group_name", "product_id").agg(
        F.max("product_name").alias("product_name"),
        _revenue(),
        F.sum("order_qty").cast("bigint").alias("quantity"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )
    w = Window.partitionBy("category_group_name").orderBy(F.desc("revenue_usd"), F.asc_nulls_first("product_id"))
    ranked = g.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("rank") <= top_n).select(
        "category_group_name", "product_id", "product_name", "revenue_usd", "quantity", "orders", "lines", "rank"
    )


def revenue_by_currency(mart: DataFrame) -> DataFrame:
    """Local-currency revenue per currency beside its USD revenue."""
    return mart.groupBy("currency_code").agg(
        F.coalesce(F.sum("line_amount_local"), F.lit(0)).cast("decimal(38,2)").alias("revenue_local"),
        _revenue(),
        F.count(F.lit(1)).alias("lines"),
        F.count("line_amount_usd").alias("priced_lines"),
    )


FUNNEL_STEPS = (
    (1, "view", "view_product_detail"),
    (2, "add_to_cart", "add_to_cart_action"),
    (3, "checkout", "checkout"),
    (4, "success", "checkout_success"),
)


def conversion_funnel(raw_events: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Plain event counts per funnel step and their share of product views.

    One filtered scan and one tiny aggregate; the steps are a constant list.
    """
    spark = raw_events.sparkSession
    step_df = spark.createDataFrame(list(steps), "step_number bigint, step string, collection string")
    counts = raw_events.filter(F.col("collection").isin(*[s[2] for s in steps])).groupBy("collection").count()
    j = F.broadcast(step_df).join(counts, "collection", "left").select(
        "step_number", "step", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("events")
    )
    # Four rows: the view count of step one is spread to every step.
    views = F.max(F.when(F.col("step_number") == steps[0][0], F.col("events"))).over(Window.partitionBy())
    return j.select(
        "step_number", "step", "events",
        F.when(views > 0, 100.0 * F.col("events") / views).alias("pct_of_views"),
    )
