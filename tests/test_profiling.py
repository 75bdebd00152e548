"""Profiles within their stated tolerances against exact counts on the sample tables."""

from pyspark.sql import functions as F

from facetwork import jobs


def test_sketches_within_tolerance(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/raw_events.parquet")
    exact = ev.agg(F.count_distinct("ip").alias("d"), F.count("ip").alias("n")).collect()[0]
    got = jobs.approx_distinct_ips(spark, sf001).collect()[0]
    assert got.exact_rows == exact.n
    assert abs(got.distinct_ips_approx - exact.d) <= max(2, 0.01 * exact.d)
    prof = {(r.table_name, r.column_name): r for r in jobs.profile_columns(spark, sf001).collect()}
    for col in ("event_id", "ip", "store_id", "current_url", "user_agent"):
        want = ev.select(F.count_distinct(col)).collect()[0][0]
        r = prof[("raw_events", col)]
        assert abs(r.distinct_approx - want) <= (2 if want < 100 else 0.02 * want), col
        assert r.null_count == ev.filter(F.col(col).isNull()).count()
        assert r.blank_count == ev.filter(F.col(col) == "").count()
    assert prof[("raw_products", "sku")].blank_count is None


def test_census_is_exact_with_fraction_one(spark, sf001):
    from facetwork.operators import profiling
    ev = spark.read.parquet(f"{sf001}/raw_events.parquet")
    full = {(r.field, r.json_type): r.n for r in profiling.json_type_census(ev, fraction=1).collect()}
    opt = ev.select(F.get_json_object("payload", "$.option").alias("o")).filter(F.col("o").isNotNull())
    assert full[("option", "array")] == opt.filter(F.col("o").startswith("[")).count()
    assert full[("option", "object")] == opt.filter(F.col("o").startswith("{")).count()
    sample = profiling.json_type_census(ev).collect()
    again = profiling.json_type_census(ev).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))


def test_sample_documents_size_and_repeatability(spark, sf001):
    from facetwork.operators.profiling import sample_rows
    docs = spark.read.parquet(f"{sf001}/event_docs.parquet").select(
        "doc", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r"))
    a = sorted(r.r for r in sample_rows(docs, 50, 1, ["f", "r"]).collect())
    b = sorted(r.r for r in sample_rows(docs, 50, 1, ["f", "r"]).collect())
    c = sorted(r.r for r in sample_rows(docs, 50, 2, ["f", "r"]).collect())
    assert len(a) == 50 and len(set(a)) == 50 and a == b and a != c
    assert sample_rows(docs, 10**6, 1, ["f", "r"]).count() == docs.count()


def test_json_censuses_are_exact_without_sampling(spark):
    from facetwork.operators import profiling
    rows = [("view", '{"a": 1, "option": {}}'), ("view", '{"a": 1, "option": {}}'), ("cart", '{"b": 1, "option": [1], "order_id": null}'),
            ("cart", '{"c": 1} junk'), ("cart", None)]
    df = spark.createDataFrame(rows, "collection string, payload string")
    keys = {(r.collection, r.key): r.n for r in profiling.json_key_census(df, fraction=1.0).collect()}
    assert keys == {("view", "a"): 2, ("view", "option"): 2, ("cart", "b"): 1, ("cart", "option"): 1, ("cart", "order_id"): 1}
    types = {(r.field, r.json_type): r.n for r in profiling.json_type_census(df, fraction=1.0).collect()}
    assert types == {("option", "object"): 2, ("option", "array"): 1, ("order_id", "null"): 1}


def test_equal_rows_are_sampled_apart(spark):
    from facetwork.operators import profiling
    kept = profiling.row_sample(spark.range(20000).selectExpr("1 AS x"), 0.05, 42).count()
    assert 850 < kept < 1150
