"""Builders of small raw tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from facetwork.plans.warehouse import RawInputs
from facetwork.sources.tables import (
    RAW_EVENT_COLUMNS, RAW_IP_LOCATION_COLUMNS, RAW_PRODUCT_COLUMNS, string_schema,
)


def one_column(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def evaluate(spark, expr_fn, values, typ="string"):
    """Apply a column function to each value and return the results in order."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {typ}")
    return [r[0] for r in df.select(expr_fn(F.col("x")).alias("y"), "i").orderBy("i").select("y").collect()]


def raw_event(**kw):
    row = dict.fromkeys(RAW_EVENT_COLUMNS)
    row.update({"_run_id": "run_test", "_exported_at": "2020-06-05T00:00:00Z", "api_version": "1.0"})
    payload = kw.pop("payload_doc", None)
    row.update(kw)
    if payload is not None:
        row["payload"] = json.dumps(payload)
    elif row["payload"] is None:
        row["payload"] = json.dumps({"_id": row["event_id"]})
    return row


def raw_events_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in RAW_EVENT_COLUMNS) for r in rows], string_schema(RAW_EVENT_COLUMNS))


def raw_ip_df(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys(RAW_IP_LOCATION_COLUMNS)
        d.update({"_run_id": "run_test", "_exported_at": "2020-06-05T00:00:00Z"})
        d.update(r)
        full.append(tuple(d[c] for c in RAW_IP_LOCATION_COLUMNS))
    return spark.createDataFrame(full, string_schema(RAW_IP_LOCATION_COLUMNS))


def raw_products_df(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys(RAW_PRODUCT_COLUMNS)
        d.update({"_run_id": "run_test", "_exported_at": "2020-06-05T00:00:00Z"})
        d.update(r)
        full.append(tuple(d[c] for c in RAW_PRODUCT_COLUMNS))
    return spark.createDataFrame(full, string_schema(RAW_PRODUCT_COLUMNS))


def seeds(spark, stores, rates):
    sc = spark.createDataFrame(stores, "store_domain string, currency_code string, market_country_code string")
    er = spark.createDataFrame(rates, "currency_code string, currency_name string, currency_symbol string, usd_per_unit decimal(18,9)")
    return sc, er


def inputs(spark, events, ips, products, stores, rates):
    sc, er = seeds(spark, stores, rates)
    return RawInputs(raw_events_df(spark, events), raw_ip_df(spark, ips), raw_products_df(spark, products), sc, er)
