"""Bring a written warehouse up to date after new raw rows land, rewriting only what they change.

The stored staging tables already hold the winner of every order, product and
IP address, so only new raw rows are read.

1. New rows are staged and compete with the stored winners of the same keys.
2. Changed orders replace their old rows and cart lines, in whichever months
   both are.  Fact rows are made again for changed orders and for orders whose
   address is now located elsewhere.
3. Dimensions are made again from the staged tables and compared with the
   stored ones.
4. The mart is made again for the months whose fact changed or that use a
   changed dimension row.

All of it is written aside first.  A month, or a dimension, whose rows are all
as before keeps its files.  What changed is listed in a last small table; from
then on the refresh counts as decided, and a run that stops while tables are
being replaced is finished by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetwork.plans import staging, star
from facetwork.plans.warehouse import MONTH_COLUMN, MONTHLY_TABLES, RawInputs, Warehouse, stored_table, with_month, write_months
from facetwork.sources.sinks import versions, write_next_version
from facetwork.sources.sizing import broadcast_if_small

CHANGES, PUBLISHED = "_changes", "_published"
# Dimensions that the mart shows, and their keys.
MART_KEYS = {"dim_store": "store_key", "dim_geo": "geo_key", "dim_product": "product_key", "dim_device": "device_key",
             "dim_customer": "customer_key", "dim_currency": "currency_key"}


def in_months(months: set) -> Column:
    """True for rows of these months, of which one may be None."""
    return F.coalesce(F.col(MONTH_COLUMN).isin(*[m for m in months if m is not None]), F.lit(None in months))


def digests(rows: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """Count and hash of the rows of each group, whatever their order."""
    values = [F.col(c) for c in columns]
    once = F.xxhash64(*values, *[v.isNull() for v in values])
    twice = F.xxhash64(once, *values)
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum(once.cast("decimal(20,0)")).alias("h"), F.bit_xor(twice).alias("x"))


class _Refresh:
    """The tables of one refresh: stored ones, and over them the months and tables written aside."""

    def __init__(self, new: RawInputs, salt: str, out_dir: str, schemas: dict[str, T.StructType]):
        self.spark, self.schemas = new.raw_events.sparkSession, schemas
        self.out = out_dir.rstrip("/")
        self.folder = f"{self.out}/_aside/{uuid.uuid4().hex[:12]}"
        self.staged = Warehouse(new, salt)
        # The stored tables, each replaced here as soon as its new rows are known.
        self.now = read_warehouse(new, salt, self.out, schemas)
        self.changes: list[tuple[str, str | None]] = []

    def stored(self, name: str, month: bool = False) -> DataFrame:
        return stored_table(self.spark, self.out, name, self.schemas[name], month)

    def winners(self, name: str, key: str, pick) -> DataFrame:
        """Staged rows that are new or win against the stored row of their key."""
        new = getattr(self.staged, name).checkpoint()
        rivals = self.stored(name).join(broadcast_if_small(new.select(key)), key, "left_semi").select(*new.columns).checkpoint()
        return pick(rivals.unionByName(new)).subtract(rivals).checkpoint()

    def replace_table(self, name: str, rows: DataFrame) -> bool:
        """Write a whole table aside; keep the stored one if it has the same rows."""
        columns = self.schemas[name].names
        rows.select(*columns).write.parquet(f"{self.folder}/{name}")
        made = stored_table(self.spark, self.folder, name, self.schemas[name])
        if digests(made, columns, []).subtract(digests(self.stored(name), columns, [])).isEmpty():
            return False
        self.changes.append((name, None))
        self.now.__dict__[name] = made
        return True

    def replace_months(self, name: str, rows: DataFrame, months: set) -> set:
        """Write whole months of a table aside; return those whose rows are not all as before."""
        if not months:
            return set()
        columns = self.schemas[name].names
        rows.select(*columns, MONTH_COLUMN).write.partitionBy(MONTH_COLUMN).parquet(f"{self.folder}/{name}")
        made, old = stored_table(self.spark, self.folder, name, self.schemas[name], True), self.stored(name, True).where(in_months(months))
        was, now = ({r[MONTH_COLUMN]: tuple(r) for r in digests(df, columns, [MONTH_COLUMN]).collect()} for df in (old, made))
        changed = {m for m in months if was.get(m) != now.get(m)}
        self.changes += [(name, m) for m in changed]
        self.now.__dict__[name] = self.stored(name, True).where(~in_months(changed)).unionByName(made.where(in_months(changed))).select(*columns)
        return changed

    def replace_orders(self, name: str, rows: DataFrame, orders: DataFrame) -> set:
        """Put these rows in the place of all rows of the orders; return the months that change."""
        rows, stored = with_month(name, rows).checkpoint(), self.stored(name, True)
        orders = broadcast_if_small(orders)
        touched = stored.join(orders, "order_id", "left_semi").select(MONTH_COLUMN).union(rows.select(MONTH_COLUMN)).distinct()
        months = {r[0] for r in touched.collect()}  # months are few
        kept = stored.where(in_months(months)).join(orders, "order_id", "left_anti").select(*rows.columns)
        return self.replace_months(name, kept.unionByName(rows), months)

    def months_using(self, dimensions: list[str]) -> set:
        """Months of the fact with a row whose dimension row changed."""
        months = None
        for name in dimensions:
            columns, key = self.schemas[name].names, MART_KEYS[name]
            old, new = self.stored(name), getattr(self.now, name).select(*columns)
            keys = broadcast_if_small(new.subtract(old).union(old.subtract(new)).select(key).distinct())
            fact = with_month("fact_sales_order_detail", self.now.fact_sales_order_detail.select(key, "order_time"))
            used = fact.join(keys, key, "left_semi").select(MONTH_COLUMN).distinct()
            months = used if months is None else months.union(used)
        return set() if months is None else {r[0] for r in months.distinct().collect()}

    def decide(self) -> None:
        """Work out every change and write it aside."""
        now, inputs = self.now, self.staged.inputs
        orders = self.winners("stg_checkout_orders", "order_id", staging.first_orders)
        changed = orders.select("order_id")
        self.replace_orders("stg_checkout_orders", orders, changed)
        self.replace_orders("stg_order_lines", staging.stg_order_lines(orders, inputs.store_currency), changed)
        for name, key, pick in (("stg_products", "product_id", staging.best_crawls), ("stg_ip_locations", "ip_hash", staging.best_lookups)):
            rows = self.winners(name, key, pick)
            if not rows.isEmpty():
                self.replace_table(name, self.stored(name).join(rows.select(key), key, "left_anti").select(*rows.columns).unionByName(rows))
            if name == "stg_ip_locations":
                moved = now.stg_order_lines.join(broadcast_if_small(rows.select(key)), key, "left_semi").select("order_id")
                changed = changed.union(moved).distinct().checkpoint()
        lines = now.stg_order_lines.join(broadcast_if_small(changed), "order_id", "left_semi")
        fact = star.fact_sales_order_detail(lines.select(*now.stg_order_lines.columns), now.stg_ip_locations, now.stg_exchange_rates)
        months = self.replace_orders("fact_sales_order_detail", fact, changed)

        made = Warehouse(inputs, now.salt)
        made.__dict__.update({name: getattr(now, name) for name in Warehouse.STAGING})
        new_rows = [name for name in (*Warehouse.DIMENSIONS, "fact_exchange_rate_usd") if self.replace_table(name, getattr(made, name))]
        months |= self.months_using([name for name in new_rows if name in MART_KEYS])
        sales = with_month("fact_sales_order_detail", now.fact_sales_order_detail).where(in_months(months)).drop(MONTH_COLUMN)
        mart = star.mart_sales(sales, *[getattr(now, name) for name in (
            "dim_geo", "dim_store", "dim_product", "dim_customer", "dim_device", "dim_currency")])
        self.replace_months("mart_sales", with_month("mart_sales", mart), {m or star.UNKNOWN_DATE["year_month"] for m in months})
        if self.changes:
            rows = [(self.folder, *change) for change in self.changes]
            write_next_version(self.spark.createDataFrame(rows, "folder string, name string, month string").coalesce(1),
                               f"{self.out}/{CHANGES}")


def publish(spark: SparkSession, out_dir: str, schemas: dict[str, T.StructType]) -> list:
    """Replace what decided refreshes list and have not replaced yet; return (table, month) of it all.

    It can be repeated: tables and months are overwritten from the copy aside.
    """
    out, replaced = out_dir.rstrip("/"), []
    marks = [f"{out}/{PUBLISHED}/version={v:06d}" for v in versions(spark, f"{out}/{PUBLISHED}")]
    done = {r.number for r in spark.read.parquet(*marks).collect()} if marks else set()
    for number in versions(spark, f"{out}/{CHANGES}"):
        if number in done:
            continue
        changes = spark.read.parquet(f"{out}/{CHANGES}/version={number:06d}").collect()  # one row a table and month
        for name in sorted({c["name"] for c in changes}):
            aside, target = changes[0].folder, f"{out}/{name}"
            if name not in MONTHLY_TABLES:
                stored_table(spark, aside, name, schemas[name]).write.mode("overwrite").parquet(target)
                continue
            months = {c.month for c in changes if c["name"] == name}
            rows = stored_table(spark, aside, name, schemas[name], True).where(in_months(months))
            left = {r[0] for r in rows.select(MONTH_COLUMN).distinct().collect()}
            write_months(rows, name, target)
            # Months that lost their last row get none by themselves, so they are overwritten by name.
            for month in months - left:
                part = "__HIVE_DEFAULT_PARTITION__" if month is None else month
                rows.drop(MONTH_COLUMN).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static") \
                    .parquet(f"{target}/{MONTH_COLUMN}={part}")
        write_next_version(spark.createDataFrame([(number,)], "number long").coalesce(1), f"{out}/{PUBLISHED}")
        replaced += [(c["name"], c.month) for c in changes]
    return replaced


def refresh_warehouse(new: RawInputs, salt: str, out_dir: str) -> Warehouse:
    """Add new raw rows to the warehouse that `materialize` wrote to `out_dir`; return its models.

    `new` holds the newly landed rows only; store currencies and exchange rates
    are those of the first build.  The result equals a build over all raw rows
    together.  Rows that are known already change nothing, so a run can be
    repeated.
    """
    spark = new.raw_events.sparkSession
    schemas = model_schemas(new, salt)
    publish(spark, out_dir, schemas)
    _Refresh(new, salt, out_dir, schemas).decide()
    publish(spark, out_dir, schemas)
    return read_warehouse(new, salt, out_dir, schemas)


def model_schemas(inputs: RawInputs, salt: str) -> dict[str, T.StructType]:
    """The columns of every model, by its name."""
    return {name: df.schema for name, df in Warehouse(inputs, salt).models().items()}


def read_warehouse(inputs: RawInputs, salt: str, out_dir: str, schemas: dict[str, T.StructType]) -> Warehouse:
    """The models of a written warehouse, read from their tables."""
    built, spark = Warehouse(inputs, salt), inputs.raw_events.sparkSession
    built.__dict__.update({name: stored_table(spark, out_dir, name, schema) for name, schema in schemas.items()})
    return built
