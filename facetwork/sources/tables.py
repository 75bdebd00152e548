"""Declared raw-layer schemas and readers for the warehouse's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the landed raw tables, in stored order; every one is nullable STRING.
RAW_EVENT_COLUMNS = (
    "event_id", "collection", "time_stamp", "local_time", "ip", "user_agent", "resolution",
    "user_id_db", "device_id", "api_version", "store_id", "current_url", "referrer_url",
    "email_address", "product_id", "viewing_product_id", "order_id", "cat_id", "collect_id",
    "payload", "_run_id", "_exported_at",
)
RAW_IP_LOCATION_COLUMNS = (
    "ip", "country_code", "country_name", "region_name", "city_name", "latitude", "longitude",
    "event_count", "geo_status", "_run_id", "_exported_at",
)
RAW_PRODUCT_COLUMNS = (
    "product_id", "product_name", "sku", "price", "currency", "category", "image_url",
    "description", "source_url", "host", "crawled_at", "success", "http_status", "error",
    "_run_id", "_exported_at",
)
# Columns of the crawl log as the crawler appends it.
FETCH_LOG_COLUMNS = (
    "product_id", "success", "http_status", "error", "product_name", "sku", "price", "currency",
    "category", "image_url", "description", "source_url", "host", "crawled_at",
)

RAW_TABLES = {
    "raw_events": RAW_EVENT_COLUMNS,
    "raw_ip_locations": RAW_IP_LOCATION_COLUMNS,
    "raw_products": RAW_PRODUCT_COLUMNS,
}


def string_schema(columns) -> T.StructType:
    """All-STRING nullable schema of a raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table named `name` stored below `base_dir`."""
    return spark.read.parquet(table_path(base_dir, name))


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared all-string schema (no inference)."""
    return spark.read.schema(string_schema(RAW_TABLES[name])).parquet(table_path(base_dir, name))
