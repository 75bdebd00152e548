"""A scheduled build writes every layer; facts and mart are month-partitioned and clustered."""

import os

from pyspark.sql import functions as F

from facetwork import jobs
from facetwork.plans.warehouse import MONTH_COLUMN, materialize


def test_materialize_writes_partitioned_layers(spark, sf001, scratch):
    wh = jobs.warehouse(spark, sf001)
    built = materialize(wh, scratch)
    root = scratch.replace("file:", "")
    months = sorted(d for d in os.listdir(os.path.join(root, "fact_sales_order_detail")) if d.startswith(MONTH_COLUMN))
    assert months and all(d.startswith(f"{MONTH_COLUMN}=") for d in months)
    assert built.fact_sales_order_detail.count() == wh.stg_order_lines.count()
    assert built.mart_sales.count() == built.fact_sales_order_detail.count()
    assert sorted(map(tuple, built.mart_sales.collect())) == sorted(map(tuple, wh.mart_sales.collect()))
    part = spark.read.parquet(os.path.join(root, "fact_sales_order_detail", months[0]))
    keys = [(r.store_key, r.product_key) for r in part.select("store_key", "product_key").collect()]
    assert keys == sorted(keys)
    mart_months = spark.read.parquet(os.path.join(root, "mart_sales")).select(MONTH_COLUMN).distinct().count()
    assert mart_months == built.mart_sales.select(F.col("year_month")).distinct().count()


def test_write_warehouse_reports_rows(spark, sf0001):
    rows = {r.table_name: r.rows for r in jobs.write_warehouse(spark, sf0001).collect()}
    wh = jobs.warehouse(spark, sf0001)
    assert rows["fact_sales_order_detail"] == wh.stg_order_lines.count() == rows["mart_sales"]
    assert rows["dim_date"] == wh.dim_date.count() and len(rows) == 11
