"""Each check kind passes on clean rows and fails on a deliberately broken row."""

from pyspark.sql import functions as F

from facetwork.operators import quality


def test_not_null_and_ranges(spark):
    t = {"t": spark.createDataFrame([(1, 5), (None, 0), (3, None)], "a int, b int")}
    nn = quality.check_not_null(t, [("t", "a", "ERROR"), ("t", "b", "WARN")]).collect()
    assert sorted((r.column_name, r.null_rows, r.severity) for r in nn) == [("a", 1, "ERROR"), ("b", 1, "WARN")]
    rg = quality.check_ranges(t, [("t", "a", ">= 1"), ("t", "b", "> 0")]).collect()
    assert [(r.column_name, r.failing_rows) for r in rg] == [("b", 1)]


def test_accepted_values_and_unique(spark):
    t = {"t": spark.createDataFrame([("A", 1, 1), ("B", 1, 1), (None, 2, None), ("A", 2, None)], "v string, k int, j int")}
    av = quality.check_accepted_values(t, [("t", "v", ("A",))]).collect()
    assert [(r.value, r.rows) for r in av] == [("B", 1)]
    uq = quality.check_unique(t, [("t", ("k",)), ("t", ("k", "j"))]).collect()
    assert sorted((r.columns, r.value, r.rows) for r in uq) == [("k", "1", 2), ("k", "2", 2), ("k,j", "1|1", 2)]


def test_relationships_and_parity(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "fk bigint")
    parent = spark.createDataFrame([(1,), (-1,)], "pk bigint")
    rel = quality.check_relationships(child, [("fk", parent, "pk")]).collect()
    assert [(r.key_value, r.lines) for r in rel] == [(2, 2)]
    a = spark.createDataFrame([(1.0,), (None,)], "line_amount_usd double").select(F.col("line_amount_usd").cast("decimal(18,2)"))
    b = spark.createDataFrame([(1.5,)], "line_amount_usd double").select(F.col("line_amount_usd").cast("decimal(18,2)"))
    assert quality.check_sum_parity(a, a).count() == 0
    assert quality.check_sum_parity(a, b).count() == 1
    assert quality.check_row_parity(a, b).count() == 1


def test_no_raw_pii(spark):
    ok = {"x": spark.createDataFrame([(1,)], "ip_hash int")}
    bad = {"y": spark.createDataFrame([(1,)], "Email int")}
    assert quality.check_no_raw_pii(spark, ok).count() == 0
    assert [tuple(r) for r in quality.check_no_raw_pii(spark, bad).collect()] == [("y", "Email")]


def test_report_lists_every_rule_once(spark, sf0001):
    from facetwork import jobs
    rows = jobs.quality_report(spark, sf0001).collect()
    assert len(rows) == len({(r.check, r.table_name, r.detail) for r in rows}) == 68
    assert {r.status for r in rows} <= {"PASS", "WARN", "ERROR"}
