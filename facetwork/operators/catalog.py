"""Product catalogue: crawl summaries, clean product records, loads and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwork.functions.categories import category_group
from facetwork.functions.text import blank_to_null, normalize_id, trim_unicode
from facetwork.sources.tables import FETCH_LOG_COLUMNS

PRODUCT_RECORD_COLUMNS = (
    "product_id", "product_name", "sku", "price", "currency", "category", "image_url",
    "description", "source_url", "host", "crawled_at",
)


def fetch_summary(log: DataFrame, worklist: DataFrame) -> DataFrame:
    """Attempts, successes and failures per HTTP status, with finished and total worklist counts."""
    per = log.groupBy("http_status").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("success")).alias("ok"),
        F.count_if(~F.coalesce(F.col("success"), F.lit(False))).alias("failed"),
    ).withColumn("_one", F.lit(1))
    terminal = log.filter(F.col("success") | (F.col("error") == "not_found")).select("product_id").distinct()
    totals = worklist.select("product_id").join(terminal.withColumn("_done", F.lit(True)), "product_id", "left").agg(
        F.count_if(F.col("_done")).alias("finished"), F.count(F.lit(1)).alias("total"),
    ).withColumn("_one", F.lit(1))
    return per.join(F.broadcast(totals), "_one").select("http_status", "attempts", "ok", "failed", "finished", "total")


def latest_successful_products(log_with_attributes: DataFrame) -> DataFrame:
    """The newest successful fetch per product as its clean record, '' as NULL."""
    ok = log_with_attributes.filter(F.col("success"))
    rec = F.struct(*[F.col(c) for c in PRODUCT_RECORD_COLUMNS if c != "product_id"])
    latest = ok.groupBy("product_id").agg(F.max_by(rec, F.col("crawled_at")).alias("_r"))
    cols = [F.col("product_id")] + [
        (blank_to_null(F.col(f"_r.{c}")) if c != "crawled_at" else F.col(f"_r.{c}")).alias(c)
        for c in PRODUCT_RECORD_COLUMNS if c != "product_id"
    ]
    return latest.select(*cols)


def _has_name(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def dedupe_prefer_named(log: DataFrame) -> DataFrame:
    """One row per product id (exact text), preferring a row that has a product name."""
    named = _has_name(F.col("product_name"))
    return log.groupBy("product_id").agg(
        F.bool_or(named).alias("has_name"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct(F.col("success"), F.col("http_status")), F.struct(named, F.col("crawled_at"))).alias("_r"),
    ).select("product_id", "has_name", "attempts", F.col("_r.success").alias("success"),
             F.col("_r.http_status").alias("http_status"))


def choose_named_rows(log: DataFrame, columns=FETCH_LOG_COLUMNS) -> DataFrame:
    """One whole crawl-log row per non-NULL product id, a named row when one exists.

    The choice is deterministic (named first, then the greatest row), so
    loading the same input twice picks the same rows.
    """
    others = [c for c in columns if c != "product_id"]
    named = _has_name(F.col("product_name"))
    row = F.struct(*[F.col(c) for c in others])
    order = F.struct(named, *[F.coalesce(F.col(c), F.lit("")) for c in others])
    picked = log.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.max_by(row, order).alias("_r"))
    return picked.select("product_id", *[F.col(f"_r.{c}").alias(c) for c in others])


def catalog_coverage(products: DataFrame, worklist: DataFrame) -> DataFrame:
    """Share of discovered ids that reached the catalogue, and of those with a category."""
    ok = products.filter(F.lower(trim_unicode(F.col("success"))) == "true").select(
        normalize_id(F.col("product_id")).alias("pid"), "category",
        F.col("crawled_at").alias("_at"))
    per = ok.groupBy("pid").agg(F.max_by(F.col("category"), F.col("_at")).alias("_cat"))
    c = per.agg(
        F.count(F.lit(1)).alias("catalogued"),
        F.count_if(F.col("_cat").isNotNull() & (F.col("_cat") != "")).alias("with_category"),
    ).withColumn("_one", F.lit(1))
    d = worklist.agg(F.count(F.lit(1)).alias("discovered")).withColumn("_one", F.lit(1))
    j = d.join(c, "_one")
    return j.select(
        "discovered", "catalogued", "with_category",
        F.when(F.col("discovered") > 0, F.col("catalogued") / F.col("discovered")).alias("coverage"),
        F.when(F.col("catalogued") > 0, F.col("with_category") / F.col("catalogued")).alias("category_share"),
    )


def validate_load(target: DataFrame, source: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows, keys loaded more than once, and whether rows equal the deduplicated input."""
    t = target.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.sum("_n").alias("total_rows"), F.count_if((F.col("_n") > 1) & F.col(key).isNotNull()).alias("duplicate_keys"),
    ).withColumn("_one", F.lit(1))
    s = source.agg(F.count_distinct(F.col(key)).alias("expected")).withColumn("_one", F.lit(1))
    j = t.join(s, "_one")
    return j.select(
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("duplicate_keys").cast("bigint"), F.col("expected").cast("bigint"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) == F.col("expected")).alias("matches"),
    )


def repair_categories(products: DataFrame) -> DataFrame:
    """Category group from the category, or from the product name when that is Unknown."""
    by_cat = category_group(F.col("category_name"))
    return products.select(
        "product_id",
        F.when(by_cat == "Unknown", category_group(F.col("product_name"))).otherwise(by_cat).alias("category_group_name"),
        (by_cat == "Unknown").alias("repaired"),
    )
