"""Incremental refresh of the sales fact after new raw rows land.

A fact row depends only on its order's winning event and cart, the IP lookup of
that event and the seeds (keys are hashes of natural keys, never lookups).  So
the refresh

1. takes the orders of new successful-checkout events, and those with an event
   from an IP that has a new lookup,
2. recomputes the fact rows of just those orders from all raw events,
3. finds the affected months: the stored months of those orders plus their
   new months (a late, earlier duplicate can move an order to another month),
4. rewrites only those month partitions; every other partition stays
   byte-for-byte as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwork.functions.text import clean_string, normalize_id
from facetwork.plans.staging import CHECKOUT_SUCCESS
from facetwork.plans.star import FACT_COLUMNS
from facetwork.plans.warehouse import MONTH_COLUMN, RawInputs, Warehouse, with_order_month
from facetwork.sources.sizing import broadcast_if_small


def touched_orders(events: DataFrame, new_events: DataFrame, new_ip_locations: DataFrame | None = None) -> DataFrame:
    """Normalised ids of orders that newly landed checkout events or IP lookups can change."""
    order_id = normalize_id(F.col("order_id")).alias("order_id")
    checkouts = lambda df: df.filter(F.col("collection") == CHECKOUT_SUCCESS)
    orders = checkouts(new_events).select(order_id)
    if new_ip_locations is not None:
        ips = new_ip_locations.select(clean_string(F.col("ip")).alias("_ip")).distinct()
        located = checkouts(events).join(broadcast_if_small(ips), clean_string(F.col("ip")) == F.col("_ip"), "left_semi")
        orders = orders.union(located.select(order_id))
    return orders.filter(F.col("order_id").isNotNull()).distinct()


def refresh_fact(inputs: RawInputs, salt: str, new_events: DataFrame, table_dir: str, work_dir: str,
                 new_ip_locations: DataFrame | None = None) -> list:
    """Make the stored fact at `table_dir` equal to a full rebuild and return the months rewritten.

    `inputs` holds all raw rows, the new ones included.  Months left without
    orders are overwritten with no rows.
    """
    spark = new_events.sparkSession
    touched = touched_orders(inputs.raw_events, new_events, new_ip_locations).checkpoint()
    orders = broadcast_if_small(touched)
    events = inputs.raw_events.filter(F.col("collection") == CHECKOUT_SUCCESS)
    events = events.join(orders, normalize_id(events["order_id"]) == orders["order_id"], "left_semi")
    scoped = RawInputs(events, inputs.raw_ip_locations, inputs.raw_products, inputs.store_currency,
                       inputs.exchange_rates)
    fresh = with_order_month(Warehouse(scoped, salt).fact_sales_order_detail)
    stored = spark.read.parquet(table_dir)
    old_of_touched = stored.join(orders, "order_id", "left_semi")
    months = (old_of_touched.select(MONTH_COLUMN).union(fresh.select(MONTH_COLUMN)).distinct())
    month_list = [r[0] for r in months.collect()]  # affected months: a short list of scalars
    if not month_list:
        return []
    in_months = F.col(MONTH_COLUMN).isin(*[m for m in month_list if m is not None])
    if None in month_list:
        in_months = in_months | F.col(MONTH_COLUMN).isNull()
    kept = stored.filter(in_months).join(orders, "order_id", "left_anti")
    replacement = kept.select(*FACT_COLUMNS, MONTH_COLUMN).unionByName(fresh.select(*FACT_COLUMNS, MONTH_COLUMN))
    # The replacement is written aside first: a table cannot be overwritten while it is read.
    staged = f"{work_dir.rstrip('/')}/replacement"
    replacement.write.mode("overwrite").partitionBy(MONTH_COLUMN).parquet(staged)
    new_parts = spark.read.parquet(staged)
    present = {r[0] for r in new_parts.select(MONTH_COLUMN).distinct().collect()}
    (new_parts.repartitionByRange(MONTH_COLUMN, "store_key", "product_key").sortWithinPartitions(MONTH_COLUMN, "store_key", "product_key")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH_COLUMN).parquet(table_dir))
    # Dynamic overwrite leaves partitions alone that get no rows, so those are overwritten by name.
    for month in set(month_list) - present:
        folder = "__HIVE_DEFAULT_PARTITION__" if month is None else month
        new_parts.select(*FACT_COLUMNS).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .parquet(f"{table_dir.rstrip('/')}/{MONTH_COLUMN}={folder}")
    return sorted(month_list, key=str)
