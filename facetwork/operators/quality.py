"""Data-quality checks on the warehouse: each returns its violations; empty passes.

Row rules over one table are evaluated together in a single aggregate, and
each check kind unions its per-table results into one small report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwork.functions.categories import CATEGORY_GROUPS
from facetwork.functions.devices import DEVICE_TYPES

PII_COLUMN_NAMES = ("email_address", "email", "ip", "user_id_db", "user_id", "device_id")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: dict[str, DataFrame], rules: list[tuple[str, str, str]],
                   keep_passing: bool = False) -> DataFrame:
    """Columns holding NULLs: rules are (table, column, severity)."""
    parts = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for t, c, sev in rules:
        by_table.setdefault(t, []).append((c, sev))
    for t, cols in by_table.items():
        agg = tables[t].agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, (c, _) in enumerate(cols)])
        entries = F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"_n{i}").cast("bigint").alias("null_rows"), F.lit(sev).alias("severity"))
            for i, (c, sev) in enumerate(cols)])
        parts.append(agg.select(F.inline(entries)))
    out = _union(parts)
    return out if keep_passing else out.filter(F.col("null_rows") > 0)


def check_ranges(tables: dict[str, DataFrame], rules: list[tuple[str, str, str]],
                 keep_passing: bool = False) -> DataFrame:
    """Values outside a bound (NULL passes): rules are (table, column, '>= 1' style rule)."""
    ops = {">=": lambda c, v: c >= v, ">": lambda c, v: c > v, "<=": lambda c, v: c <= v, "<": lambda c, v: c < v}
    parts = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for t, c, rule in rules:
        by_table.setdefault(t, []).append((c, rule))
    for t, cols in by_table.items():
        aggs = []
        for i, (c, rule) in enumerate(cols):
            op, val = rule.split()
            aggs.append(F.count_if(~ops[op](F.col(c), F.lit(val).cast(tables[t].schema[c].dataType))).alias(f"_n{i}"))
        entries = F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(f"_n{i}").cast("bigint").alias("failing_rows"))
            for i, (c, rule) in enumerate(cols)])
        parts.append(tables[t].agg(*aggs).select(F.inline(entries)))
    out = _union(parts)
    return out if keep_passing else out.filter(F.col("failing_rows") > 0)


def check_accepted_values(tables: dict[str, DataFrame], rules: list[tuple[str, str, tuple]]) -> DataFrame:
    """Values outside an allowed list (NULL passes), with their row counts."""
    parts = []
    for t, c, allowed in rules:
        bad = tables[t].filter(F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
        parts.append(bad.groupBy(F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "rows"))
    return _union(parts)


def check_unique(tables: dict[str, DataFrame], rules: list[tuple[str, tuple[str, ...]]]) -> DataFrame:
    """Values (single or combined columns, NULLs ignored) that occur more than once."""
    parts = []
    for t, cols in rules:
        df = tables[t].filter(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False)) if len(cols) > 1 else \
            tables[t].filter(F.col(cols[0]).isNotNull())
        g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
        parts.append(g.select(
            F.lit(t).alias("table_name"), F.lit(",".join(cols)).alias("columns"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("value"), "rows"))
    return _union(parts)


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL values of a foreign key that no parent row has, with their line counts."""
    keys = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value")).agg(
        F.count(F.lit(1)).alias("lines"))
    return keys.join(parent.select(F.col(parent_key).alias("key_value")).distinct(), "key_value", "left_anti")


def check_relationships(child: DataFrame, rules: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-NULL foreign keys of `child` with no parent row: (column, parent, parent key)."""
    return _union([orphan_keys(child, col, parent, pkey).select(
        F.lit(col).alias("key_column"), F.col("key_value").cast("bigint"), "lines") for col, parent, pkey in rules])


def check_domain_currency(lines: DataFrame) -> DataFrame:
    """Order-line shop domains without a currency, with their line counts."""
    return lines.filter(F.col("currency_code").isNull()).groupBy("store_domain").agg(F.count(F.lit(1)).alias("lines"))


def check_row_parity(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """The fact's and the staged lines' row counts, when they differ."""
    a = fact.agg(F.count(F.lit(1)).alias("fact_rows")).withColumn("_one", F.lit(1))
    b = lines.agg(F.count(F.lit(1)).alias("line_rows")).withColumn("_one", F.lit(1))
    return a.join(b, "_one").filter(F.col("fact_rows") != F.col("line_rows")).select("fact_rows", "line_rows")


def check_sum_parity(fact: DataFrame, mart: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Fact and mart USD totals (NULL as 0), when they differ by more than the tolerance."""
    def total(df, name):
        return df.agg(F.coalesce(F.sum("line_amount_usd"), F.lit(0)).cast("decimal(38,2)").alias(name)).withColumn(
            "_one", F.lit(1))
    j = total(fact, "fact_usd").join(total(mart, "mart_usd"), "_one")
    return j.filter(F.abs(F.col("fact_usd") - F.col("mart_usd")) > tolerance).select("fact_usd", "mart_usd")


def check_no_raw_pii(spark: SparkSession, tables: dict[str, DataFrame], names=PII_COLUMN_NAMES) -> DataFrame:
    """Output columns named like a raw personal identifier (from the schemas)."""
    rows = [(t, f.name) for t, df in tables.items() for f in df.schema.fields if f.name.lower() in names]
    return spark.createDataFrame(rows, "table_name string, column_name string")


# ---------------------------------------------------------------- the warehouse's rule set

NOT_NULL_RULES = [
    ("stg_checkout_orders", "order_id", "ERROR"), ("stg_checkout_orders", "order_time", "ERROR"),
    ("stg_checkout_orders", "store_domain", "ERROR"),
    ("stg_order_lines", "product_id", "ERROR"), ("stg_order_lines", "order_qty", "ERROR"),
    ("stg_order_lines", "currency_code", "ERROR"), ("stg_order_lines", "unit_price_local", "WARN"),
    ("stg_products", "product_id", "ERROR"), ("stg_exchange_rates", "usd_per_unit", "ERROR"),
    ("stg_ip_locations", "ip_hash", "ERROR"), ("store_currency", "store_domain", "ERROR"),
    ("exchange_rates", "currency_code", "ERROR"), ("fact_exchange_rate_usd", "exchange_rate_to_usd", "ERROR"),
    ("fact_sales_order_detail", "order_qty", "ERROR"), ("fact_sales_order_detail", "line_amount_usd", "WARN"),
]

RANGE_RULES = [
    ("stg_order_lines", "order_qty", ">= 1"), ("stg_order_lines", "unit_price_local", ">= 0"),
    ("stg_exchange_rates", "usd_per_unit", "> 0"), ("fact_exchange_rate_usd", "exchange_rate_to_usd", "> 0"),
    ("fact_sales_order_detail", "order_qty", ">= 1"), ("fact_sales_order_detail", "line_amount_local", ">= 0"),
]

ACCEPTED_VALUE_RULES = [
    ("stg_products", "category_group_name", CATEGORY_GROUPS),
    ("dim_product", "category_group_name", CATEGORY_GROUPS),
    ("dim_geo", "geo_level", ("city", "region", "country", "unknown")),
    ("dim_device", "device_type", DEVICE_TYPES),
    ("dim_customer", "customer_type", ("Registered", "Guest", "Unknown")),
]

UNIQUE_RULES = [
    ("stg_checkout_orders", ("order_id",)), ("stg_order_lines", ("order_id", "line_number")),
    ("stg_products", ("product_id",)), ("stg_ip_locations", ("ip_hash",)),
    ("store_currency", ("store_domain",)), ("exchange_rates", ("currency_code",)),
    ("dim_date", ("date_key",)), ("dim_store", ("store_key",)), ("dim_geo", ("geo_key",)),
    ("dim_product", ("product_key",)), ("dim_device", ("device_key",)), ("dim_customer", ("customer_key",)),
    ("dim_currency", ("currency_key",)), ("fact_exchange_rate_usd", ("date_key", "currency_key")),
    ("fact_sales_order_detail", ("sales_order_detail_key",)), ("mart_sales", ("sales_order_detail_key",)),
]


# Rules on generated keys and cleaned seeds, which only the full report tests.
KEY_NOT_NULL_RULES = [
    ("stg_exchange_rates", "currency_code", "ERROR"), ("dim_date", "date_key", "ERROR"), ("dim_store", "store_key", "ERROR"),
    ("dim_geo", "geo_key", "ERROR"), ("dim_product", "product_key", "ERROR"), ("dim_device", "device_key", "ERROR"),
    ("dim_customer", "customer_key", "ERROR"), ("dim_currency", "currency_key", "ERROR"),
    ("fact_exchange_rate_usd", "exchange_rate_key", "ERROR"), ("fact_sales_order_detail", "sales_order_detail_key", "ERROR"),
    ("mart_sales", "sales_order_detail_key", "ERROR"),
]
KEY_UNIQUE_RULES = [("stg_exchange_rates", ("currency_code",)), ("fact_exchange_rate_usd", ("exchange_rate_key",))]


def warehouse_tables(wh) -> dict[str, DataFrame]:
    """Every model of a Warehouse plus its two seeds, by name."""
    t = dict(wh.models())
    t["store_currency"] = wh.inputs.store_currency
    t["exchange_rates"] = wh.inputs.exchange_rates
    return t


def fact_relationship_rules(wh) -> list[tuple[str, DataFrame, str]]:
    return [
        ("store_key", wh.dim_store, "store_key"), ("product_key", wh.dim_product, "product_key"),
        ("geo_key", wh.dim_geo, "geo_key"), ("device_key", wh.dim_device, "device_key"),
        ("date_key", wh.dim_date, "date_key"), ("customer_key", wh.dim_customer, "customer_key"),
        ("currency_key", wh.dim_currency, "currency_key"),
    ]


def reference_rules(wh) -> list[tuple[str, str, DataFrame, str]]:
    """Every foreign key of the warehouse: (table, column, parent, parent key)."""
    return [("fact_sales_order_detail", *rule) for rule in fact_relationship_rules(wh)] + [
        ("fact_exchange_rate_usd", "date_key", wh.dim_date, "date_key"),
        ("fact_exchange_rate_usd", "currency_key", wh.dim_currency, "currency_key"),
        ("stg_order_lines", "currency_code", wh.stg_exchange_rates, "currency_code"),
    ]


def quality_report(wh) -> DataFrame:
    """Every data test of the warehouse: (check, table_name, detail, failures, status).

    Each test reads its models once more, so `wh` should read written tables.
    status is PASS when nothing fails, else the rule's severity (WARN for
    the two NULL-price rules, ERROR otherwise).  Row rules of one table
    share one aggregate; the rule list itself is a small constant table.
    """
    t = warehouse_tables(wh)
    spark = wh.inputs.raw_events.sparkSession
    nn = check_not_null(t, NOT_NULL_RULES + KEY_NOT_NULL_RULES, keep_passing=True).select(
        F.lit("not_null").alias("check"), "table_name", F.col("column_name").alias("detail"),
        F.col("null_rows").alias("failures"), "severity")
    rg = check_ranges(t, RANGE_RULES, keep_passing=True).select(
        F.lit("range").alias("check"), "table_name", F.concat_ws(" ", "column_name", "rule").alias("detail"),
        F.col("failing_rows").alias("failures"), F.lit("ERROR").alias("severity"))
    found = _union([
        check_accepted_values(t, ACCEPTED_VALUE_RULES).groupBy("table_name", F.col("column_name").alias("detail"))
        .agg(F.sum("rows").alias("failures")).withColumn("check", F.lit("accepted_values")),
        check_unique(t, UNIQUE_RULES + KEY_UNIQUE_RULES).groupBy("table_name", F.col("columns").alias("detail"))
        .agg(F.count(F.lit(1)).alias("failures")).withColumn("check", F.lit("unique")),
        *[orphan_keys(t[child], col, parent, pkey).agg(F.count(F.lit(1)).alias("failures")).withColumns(
            {"table_name": F.lit(child), "detail": F.lit(col), "check": F.lit("relationship")})
          for child, col, parent, pkey in reference_rules(wh)],
        check_domain_currency(wh.stg_order_lines).agg(F.sum("lines").alias("failures"))
        .withColumn("table_name", F.lit("stg_order_lines")).withColumn("detail", F.lit("store_domain"))
        .withColumn("check", F.lit("domain_currency")),
        check_row_parity(wh.fact_sales_order_detail, wh.stg_order_lines).agg(F.count(F.lit(1)).alias("failures"))
        .withColumn("table_name", F.lit("fact_sales_order_detail")).withColumn("detail", F.lit("rows"))
        .withColumn("check", F.lit("row_parity")),
        check_sum_parity(wh.fact_sales_order_detail, wh.mart_sales).agg(F.count(F.lit(1)).alias("failures"))
        .withColumn("table_name", F.lit("mart_sales")).withColumn("detail", F.lit("line_amount_usd"))
        .withColumn("check", F.lit("sum_parity")),
    ])
    listed = (
        [("accepted_values", tb, c) for tb, c, _ in ACCEPTED_VALUE_RULES]
        + [("unique", tb, ",".join(cols)) for tb, cols in UNIQUE_RULES + KEY_UNIQUE_RULES]
        + [("relationship", tb, c) for tb, c, _, _ in reference_rules(wh)]
        + [("domain_currency", "stg_order_lines", "store_domain"), ("row_parity", "fact_sales_order_detail", "rows"),
           ("sum_parity", "mart_sales", "line_amount_usd")]
    )
    rules = spark.createDataFrame(listed, "check string, table_name string, detail string")
    rest = rules.join(found, ["check", "table_name", "detail"], "left").select(
        "check", "table_name", "detail", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        F.lit("ERROR").alias("severity"))
    allrows = _union([nn, rg, rest])
    return allrows.select(
        "check", "table_name", "detail", F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "PASS").otherwise(F.col("severity")).alias("status"))
