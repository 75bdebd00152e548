"""Profiling of the raw layer: sizes, schemas, NULLs, distinct values, JSON shapes.

Each profile is one scan with one wide aggregate (or one shuffle), so it
scales with the table, and approximate distinct counts use HyperLogLog++
sketches with a relative error chosen well inside the reported tolerance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetwork.functions.ipaddr import is_valid_ip_text
from facetwork.functions.text import DECIMAL_TEXT, is_integer_text, json_object_keys
from facetwork.functions.timefn import MAX_EPOCH

EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"
# HyperLogLog sketch sizes (log2 of the register count).  The relative
# standard error is about 1.04 / sqrt(2^lg_k): 0.29% at 17 keeps a 1% bound
# at 3.5 sigma; 0.41% at 16 keeps the column profile's 2% bound at 5 sigma.
# The sketches (Apache DataSketches) are compact binary aggregation buffers,
# merged map-side, so memory per group stays a few tens of kilobytes.
DISTINCT_IPS_LG_K = 17
PROFILE_LG_K = 16


def approx_distinct(c: Column, lg_k: int) -> Column:
    """Approximate count of distinct non-NULL values with a HyperLogLog sketch."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("bigint")


def table_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and stored size in GB (bytes / 1e9 over distinct files) per file-backed table."""
    parts = []
    for name, df in tables.items():
        rows = df.agg(F.count(F.lit(1)).alias("row_count"))
        files = df.select("_metadata.file_path", "_metadata.file_size").distinct().agg(
            F.sum("file_size").alias("bytes"))
        # Two one-row aggregates side by side.
        parts.append(rows.withColumn("_one", F.lit(1)).join(files.withColumn("_one", F.lit(1)), "_one").select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
            (F.coalesce(F.col("bytes"), F.lit(0)) / 1e9).alias("size_gb")))
    return _union(parts)


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Position, name, SQL type and nullability of every column (from the schemas)."""
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString().lower(), "YES" if f.nullable else "NO")
        for name, df in tables.items() for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, ordinal_position bigint, column_name string, data_type string, is_nullable string")


def profile_columns(df: DataFrame, table_name: str, columns=None, with_blanks: bool = False,
                    lg_k: int = PROFILE_LG_K) -> DataFrame:
    """Per column: rows, NULL count and percent, blank count and approximate distinct count.

    One scan computes every column's figures in a single aggregate (each
    distinct count is a compact HyperLogLog sketch merged map-side); the wide
    result row is then unpivoted to one row per column.
    """
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        aggs.append(approx_distinct(F.col(c).cast("string"), lg_k).alias(f"_d{i}"))
        if with_blanks:
            aggs.append(F.count_if(F.col(c) == "").alias(f"_b{i}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("_total") - F.col(f"_nn{i}")).alias("null_count"),
            (F.col(f"_b{i}") if with_blanks else F.lit(None).cast("bigint")).alias("blank_count"),
            F.col(f"_d{i}").alias("distinct_approx"),
        ) for i, c in enumerate(cols)
    ])
    long = wide.select(F.col("_total"), F.inline(entries))
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("_total").cast("bigint").alias("total_rows"),
        F.col("null_count").cast("bigint"),
        F.when(F.col("_total") > 0, F.round(100.0 * F.col("null_count") / F.col("_total"), 2)).alias("null_pct"),
        F.col("blank_count").cast("bigint"),
        F.col("distinct_approx").cast("bigint"),
    )


def value_distribution(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of `col` (NULL its own value) and their percent of all rows."""
    g = df.groupBy(col).agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy())
    return g.select(col, "events", F.round(100.0 * F.col("events") / total, 2).alias("pct"))


def key_uniqueness(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct non-NULL keys and their difference (NULLs and repeats both count)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct(F.col(key)).alias("distinct_keys")
    ).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        "total_rows", "distinct_keys", (F.col("total_rows") - F.col("distinct_keys")).alias("duplicate_rows"),
    )


def _not_int(c: Column) -> Column:
    return c.isNotNull() & ~F.coalesce(is_integer_text(c), F.lit(False))


def event_conformance(events: DataFrame) -> DataFrame:
    """Counts of raw event values that do not fit their intended types.

    IP validity needs a full address parse, so it is judged once per
    distinct IP text (counted map-side first) and weighted by its rows.
    """
    rows = events.agg(
        F.count_if(_not_int(F.col("time_stamp"))).alias("time_stamp_not_int"),
        F.count_if(_not_int(F.col("store_id"))).alias("store_id_not_int"),
        F.count_if(_not_int(F.col("product_id"))).alias("product_id_not_int"),
        F.count_if(_not_int(F.col("user_id_db")) & (F.col("user_id_db") != "")).alias("user_id_db_not_int"),
        F.count_if(F.col("email_address").isNotNull() & (F.col("email_address") != "")
                   & ~F.col("email_address").rlike(EMAIL_PATTERN)).alias("email_invalid"),
    ).withColumn("_one", F.lit(1))
    per_ip = events.filter(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("_n"))
    ips = per_ip.agg(F.coalesce(F.sum(F.when(~F.coalesce(is_valid_ip_text(F.col("ip")), F.lit(False)), F.col("_n"))),
                                F.lit(0)).alias("ip_invalid")).withColumn("_one", F.lit(1))
    return rows.join(ips, "_one").select(
        "time_stamp_not_int", "store_id_not_int", "product_id_not_int", "user_id_db_not_int",
        F.col("ip_invalid").cast("bigint"), "email_invalid")


def _epoch_ts(c: Column) -> Column:
    return F.when(F.abs(c) <= MAX_EPOCH, F.timestamp_seconds(c))


def event_time_range(events: DataFrame) -> DataFrame:
    """First and last event time over integer-text epoch seconds."""
    t = F.when(is_integer_text(F.col("time_stamp")), F.col("time_stamp").try_cast("bigint"))
    return events.agg(F.min(t).alias("_lo"), F.max(t).alias("_hi")).select(
        _epoch_ts(F.col("_lo")).alias("first_event"), _epoch_ts(F.col("_hi")).alias("last_event"))


def row_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability `fraction`; equal rows are drawn apart.

    Repeatable for the same stored files; fraction 1 keeps every row.
    """
    return df if fraction >= 1 else df.sample(fraction, seed)


POLYMORPHIC_FIELDS = ("option", "order_id", "utm_source", "utm_medium", "recommendation_product_position", "cart_products")


def _json_type(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string").when(t == "BOOLEAN", "boolean").when(t == "VOID", "null")
            .otherwise("number"))


def json_type_census(events: DataFrame, fields=POLYMORPHIC_FIELDS, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """JSON types taken by payload fields on a seeded sample; absent fields are not counted."""
    s = row_sample(events, fraction, seed).select(F.expr("try_parse_json(payload)").alias("v"))
    pairs = F.array(*[
        F.struct(F.lit(f).alias("field"), _json_type(F.try_variant_get(F.col("v"), f"$.{f}", "variant")).alias("json_type"))
        for f in fields
    ])
    return (s.select(F.inline(pairs)).filter(F.col("json_type").isNotNull())
            .groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("n")))


def _payload_keys() -> Column:
    return F.array_distinct(json_object_keys(F.col("payload")))


def json_key_census(events: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Top-level payload keys per event type on a seeded sample (distinct keys per row)."""
    s = row_sample(events, fraction, seed)
    return (s.select("collection", F.explode(_payload_keys()).alias("key"))
            .groupBy("collection", "key").agg(F.count(F.lit(1)).alias("n")))


def path_event_types(events: DataFrame, shown: int = 4) -> DataFrame:
    """For each top-level payload key, the event types holding it, as a short label.

    Event types per key are bounded by the number of event types, so the
    per-key sets stay small whatever the table size.
    """
    per_key = (events.select("collection", F.explode(_payload_keys()).alias("path"))
               .groupBy("path").agg(F.sort_array(F.collect_set("collection")).alias("types")))
    all_types = events.agg(F.sort_array(F.collect_set("collection")).alias("_all")).withColumn("_one", F.lit(1))
    j = per_key.withColumn("_one", F.lit(1)).join(F.broadcast(all_types), "_one")
    n = F.size("types")
    more = n - shown
    label = F.when(F.col("types") == F.col("_all"), F.lit("all")).otherwise(
        F.concat(F.array_join(F.slice("types", 1, shown), ", "),
                 F.when(more > 0, F.concat(F.lit(" (+"), more.cast("string"), F.lit(")"))).otherwise(F.lit(""))))
    return j.select("path", n.cast("bigint").alias("n_types"), label.alias("label"))


def ip_conformance(ip_locations: DataFrame) -> DataFrame:
    """Key uniqueness and uncastable values of the IP lookup table."""
    def not_float(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).rlike(DECIMAL_TEXT)
    return ip_locations.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("ip").alias("distinct_ip"),
        F.count_if(not_float("latitude")).alias("lat_not_float"),
        F.count_if(not_float("longitude")).alias("lon_not_float"),
        F.count_if(~F.coalesce(is_integer_text(F.col("event_count")), F.lit(False))).alias("event_count_not_int"),
    )


def _int_or_null(c: Column) -> Column:
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def geo_status_summary(ip_locations: DataFrame) -> DataFrame:
    """Lookups and summed integer event counts per lookup status."""
    return ip_locations.groupBy("geo_status").agg(
        F.count(F.lit(1)).alias("n_ips"), F.sum(_int_or_null(F.col("event_count"))).cast("bigint").alias("n_events"))


def top_countries(ip_locations: DataFrame, n: int = 15) -> DataFrame:
    """The n countries (as stored) with the most events among FOUND lookups."""
    g = ip_locations.filter(F.col("geo_status") == "FOUND").groupBy("country_name").agg(
        F.sum(_int_or_null(F.col("event_count"))).cast("bigint").alias("n_events"))
    return _top(g, [F.desc_nulls_last("n_events"), F.asc_nulls_first("country_name")], n,
                ["country_name", "n_events"])


def product_conformance(products: DataFrame) -> DataFrame:
    """Key uniqueness and uncastable values of the product table."""
    ts = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
    return products.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("product_id").alias("distinct_product_id"),
        F.count_if(~F.coalesce(is_integer_text(F.col("product_id")), F.lit(False))).alias("product_id_not_int"),
        F.count_if(F.col("price").isNotNull() & ~F.col("price").rlike(DECIMAL_TEXT)).alias("price_not_numeric"),
        F.count_if(~F.coalesce(F.col("crawled_at").rlike(ts), F.lit(False))).alias("crawled_at_not_timestamp"),
    )


def top_categories(products: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent categories as stored, NULL included."""
    g = products.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    return _top(g, [F.desc("n"), F.asc_nulls_first("category")], n, ["category", "n"])


def _top(g: DataFrame, order: list[Column], n: int, cols: list[str]) -> DataFrame:
    """First n rows by `order` with a 1-based rank (a top-k report)."""
    top = g.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")).select(*cols, "rank")


def ip_join_coverage(events: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Events with an IP that find a lookup row, and how many of those are located.

    Both sides are aggregated per IP before the join (so a hot IP is one
    row), and an event whose IP has k lookup rows counts k times, exactly as
    a plain join of the two tables would.
    """
    ev = events.filter(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("_n"))
    lk = ip_locations.groupBy(F.col("ip").alias("_ip")).agg(
        F.count(F.lit(1)).alias("_k"), F.count_if(F.col("geo_status") == "FOUND").alias("_kf"))
    j = ev.join(lk, ev["ip"] == lk["_ip"], "left")
    a = j.agg(
        F.sum(F.col("_n") * F.coalesce(F.greatest(F.col("_k"), F.lit(1)), F.lit(1))).alias("events_with_ip"),
        F.sum(F.col("_n") * F.coalesce(F.col("_k"), F.lit(0))).alias("matched_ip"),
        F.sum(F.col("_n") * F.coalesce(F.col("_kf"), F.lit(0))).alias("matched_with_location"),
    )
    return a.select(
        F.coalesce(F.col("events_with_ip"), F.lit(0)).cast("bigint").alias("events_with_ip"),
        F.coalesce(F.col("matched_ip"), F.lit(0)).cast("bigint").alias("matched_ip"),
        F.coalesce(F.col("matched_with_location"), F.lit(0)).cast("bigint").alias("matched_with_location"),
        F.when(F.col("events_with_ip") > 0,
               F.round(100.0 * F.col("matched_with_location") / F.col("events_with_ip"), 2)).alias("location_coverage_pct"),
    )


def product_join_coverage(events: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct event product ids found in the product table (k matches count k times)."""
    ids = events.filter(F.col("product_id").isNotNull() & (F.col("product_id") != "")).select("product_id").distinct()
    pk = products.groupBy(F.col("product_id").alias("_pid")).agg(F.count(F.lit(1)).alias("_k"))
    j = ids.join(pk, ids["product_id"] == pk["_pid"], "left")
    a = j.agg(
        F.sum(F.coalesce(F.greatest(F.col("_k"), F.lit(1)), F.lit(1))).alias("joined"),
        F.sum(F.coalesce(F.col("_k"), F.lit(0))).alias("found"),
    )
    return a.select(
        F.coalesce(F.col("joined"), F.lit(0)).cast("bigint").alias("distinct_product_id_in_events"),
        F.coalesce(F.col("found"), F.lit(0)).cast("bigint").alias("found_in_products"),
        F.when(F.col("joined") > 0, F.round(100.0 * F.col("found") / F.col("joined"), 2)).alias("product_coverage_pct"),
    )


def sample_rows(df: DataFrame, n: int, seed: int, position_cols: list[str]) -> DataFrame:
    """A uniform sample of min(n, rows) rows without replacement, repeatable by seed.

    Every row gets a uniform score from a seeded hash of its position columns
    (stable across runs and partitionings); the n lowest scores win.  A
    first pass keeps only rows below a threshold a few standard deviations
    above n / rows, so the final top-n sort sees about n rows, never the
    whole table.
    """
    scored = df.withColumn("_u", F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in position_cols]), F.lit(1 << 62)) / float(1 << 62))
    total = df.count()
    if total <= n:
        return df
    p = n / total
    cut = min(1.0, p + 8.0 * (p * (1 - p) / total) ** 0.5 + 64.0 / total)
    candidates = scored.filter(F.col("_u") < cut)
    if candidates.count() < n:
        candidates = scored
    return candidates.orderBy("_u", *position_cols).limit(n).drop("_u")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
