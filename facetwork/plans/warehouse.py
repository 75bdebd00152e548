"""Compose the raw tables into the full warehouse: staging, core and mart.

`Warehouse` builds every model lazily from the raw inputs, so one query only
plans what it needs and Spark reuses identical shuffles inside one plan.
`materialize` writes the core and mart tables the way a scheduled build
does: the sales fact partitioned by order month and clustered by store and
product key, the mart by order month and clustered by country and category
group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetwork.functions.timefn import utc_date, year_month
from facetwork.plans import staging, star
from facetwork.sources.tables import read_raw, read_table

MONTH_COLUMN = "order_month"


@dataclass
class RawInputs:
    raw_events: DataFrame
    raw_ip_locations: DataFrame
    raw_products: DataFrame
    store_currency: DataFrame
    exchange_rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RawInputs":
        return cls(
            raw_events=read_raw(spark, data_dir, "raw_events"),
            raw_ip_locations=read_raw(spark, data_dir, "raw_ip_locations"),
            raw_products=read_raw(spark, data_dir, "raw_products"),
            store_currency=read_table(spark, data_dir, "store_currency"),
            exchange_rates=read_table(spark, data_dir, "exchange_rates"),
        )


class Warehouse:
    """All staging, core and mart models of one build, as lazy DataFrames.

    With `keep_staged_orders`, the staged orders (read by the order lines and
    four dimensions) are kept in executor memory, spilling to disk, after
    their first computation, so later models and queries do not rescan the
    raw events.  A lost executor only means that part is recomputed from
    its lineage.  `release` drops them.
    """

    def __init__(self, inputs: RawInputs, salt: str, keep_staged_orders: bool = False):
        self.inputs = inputs
        self.salt = salt
        self.keep_staged_orders = keep_staged_orders

    def release(self) -> None:
        """Drop kept intermediate results from executor memory and disk."""
        if self.keep_staged_orders and "stg_checkout_orders" in self.__dict__:
            self.__dict__["stg_checkout_orders"].unpersist()

    # staging
    @cached_property
    def stg_checkout_orders(self) -> DataFrame:
        orders = staging.stg_checkout_orders(self.inputs.raw_events, self.salt)
        if self.keep_staged_orders:
            from pyspark import StorageLevel
            orders = orders.persist(StorageLevel.MEMORY_AND_DISK)
        return orders

    @cached_property
    def stg_order_lines(self) -> DataFrame:
        return staging.stg_order_lines(self.stg_checkout_orders, self.inputs.store_currency)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.inputs.raw_products)

    @cached_property
    def stg_ip_locations(self) -> DataFrame:
        return staging.stg_ip_locations(self.inputs.raw_ip_locations, self.salt)

    @cached_property
    def stg_exchange_rates(self) -> DataFrame:
        return staging.stg_exchange_rates(self.inputs.exchange_rates)

    # core
    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.stg_checkout_orders)

    @cached_property
    def dim_store(self) -> DataFrame:
        return star.dim_store(self.stg_checkout_orders, self.inputs.store_currency)

    @cached_property
    def dim_geo(self) -> DataFrame:
        return star.dim_geo(self.stg_ip_locations)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.stg_order_lines, self.stg_products)

    @cached_property
    def dim_device(self) -> DataFrame:
        return star.dim_device(self.stg_checkout_orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.stg_checkout_orders)

    @cached_property
    def dim_currency(self) -> DataFrame:
        return star.dim_currency(self.stg_exchange_rates)

    @cached_property
    def fact_exchange_rate_usd(self) -> DataFrame:
        return star.fact_exchange_rate_usd(self.dim_date, self.stg_exchange_rates)

    @cached_property
    def fact_sales_order_detail(self) -> DataFrame:
        return star.fact_sales_order_detail(self.stg_order_lines, self.stg_ip_locations, self.stg_exchange_rates)

    # mart
    @cached_property
    def mart_sales(self) -> DataFrame:
        return star.mart_sales(
            self.fact_sales_order_detail, self.dim_geo, self.dim_store,
            self.dim_product, self.dim_customer, self.dim_device, self.dim_currency,
        )

    STAGING = ("stg_checkout_orders", "stg_order_lines", "stg_products", "stg_ip_locations", "stg_exchange_rates")
    DIMENSIONS = ("dim_date", "dim_store", "dim_geo", "dim_product", "dim_device", "dim_customer", "dim_currency")
    FACTS = ("fact_exchange_rate_usd", "fact_sales_order_detail")

    def models(self) -> dict[str, DataFrame]:
        """Every model by name: staging, dimensions, facts and the mart."""
        names = self.STAGING + self.DIMENSIONS + self.FACTS + ("mart_sales",)
        return {n: getattr(self, n) for n in names}


def register_views(wh: Warehouse, prefix: str = "") -> list[str]:
    """Expose every model as a temporary view (staging stays a view over the raw tables)."""
    names = []
    for name, df in wh.models().items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def with_order_month(df: DataFrame) -> DataFrame:
    """Add the 'YYYY-MM' partition column of order_time (NULL for no time)."""
    return df.withColumn(MONTH_COLUMN, year_month(utc_date(F.col("order_time"))))


# Tables stored by order month, and what their rows are sorted by within a month.
MONTHLY_TABLES = {
    "stg_checkout_orders": ("order_id",),
    "stg_order_lines": ("order_id",),
    "fact_sales_order_detail": ("store_key", "product_key"),
    "mart_sales": ("country_code", "category_group_name", "sales_order_detail_key"),
}


def write_months(rows: DataFrame, table: str, path: str) -> None:
    """Write rows that have a month column, replacing the months they are of and no others.

    Ranges run through the sort columns within a month, so a large month has many writers.
    """
    by = (MONTH_COLUMN, *MONTHLY_TABLES[table])
    (rows.repartitionByRange(*by).sortWithinPartitions(*by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_COLUMN).parquet(path))


def with_month(table: str, rows: DataFrame) -> DataFrame:
    """Add the month column of a monthly table: the mart's is its year_month, which names unknown months."""
    return rows.withColumn(MONTH_COLUMN, F.col("year_month")) if table == "mart_sales" else with_order_month(rows)


def write_fact(fact: DataFrame, path: str) -> None:
    """Write the sales fact partitioned by order month, clustered by store and product key."""
    write_months(with_order_month(fact), "fact_sales_order_detail", path)


def materialize(wh: Warehouse, out_dir: str) -> Warehouse:
    """Write staging, dimensions, facts and the mart below `out_dir`, a new folder.

    Each model is written once and read back (cutting the lineage) before those
    built on it.  Returns a Warehouse whose models read the written tables.
    """
    spark = wh.inputs.raw_events.sparkSession
    built = Warehouse(wh.inputs, wh.salt)
    for name in (*Warehouse.STAGING, *Warehouse.DIMENSIONS, *Warehouse.FACTS, "mart_sales"):
        rows, path = getattr(built, name), f"{out_dir.rstrip('/')}/{name}"
        if name in MONTHLY_TABLES:
            write_months(with_month(name, rows), name, path)
        else:
            rows.write.mode("overwrite").parquet(path)
        built.__dict__[name] = stored_table(spark, out_dir, name, rows.schema)
    return built


def stored_table(spark: SparkSession, folder: str, name: str, schema: T.StructType, month: bool = False) -> DataFrame:
    """A written model; with `month`, the month column of a monthly table comes last."""
    found = T.StructType([*schema.fields])
    if name in MONTHLY_TABLES:
        found = found.add(MONTH_COLUMN, T.StringType())
    rows = spark.read.schema(found).parquet(f"{folder.rstrip('/')}/{name}")
    return rows if month else rows.select(*schema.names)
