"""Hand-written documents and pages, odd ones included (all made up for the tests)."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from facetwork.operators import document_profile
from facetwork.operators.document_profile import profile_documents

DEEP = '{"a":' * 100_000 + "1" + "}" * 100_000


def _docs(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "doc string")


def test_profile_counts_types_and_masks_people(spark):
    docs = ['{"ip": "1.2.3.4", "n": 1, "cart": [{"price": "5"}, {"other": 1}], "o": {"deep": {"x": 1.5}}}',
            '{"ip": " ", "n": "two", "cart": [], "o": null}', '{"n": 2, "cart": [1]}', "broken"]
    got = {r.path: tuple(r)[1:] for r in profile_documents(_docs(spark, docs), "doc").collect()}
    assert got == {
        "ip": (["string"], 50.0, 50.0, "***"), "n": (["integer", "string"], 75.0, 0.0, "1"), "cart": (["array"], 75.0, 0.0, None),
        "cart[].price": (["string"], 25.0, 0.0, "5"), "o": (["null", "object"], 50.0, 50.0, None),
        "o.deep": (["object"], 25.0, 0.0, None), "o.deep.x": (["number"], 25.0, 0.0, "1.5")}


def test_profile_sorts_counts_and_not_fields(spark):
    values = ["b", "-", None, "é", "a", 1]
    fields = spark.range(0, 60_000, numPartitions=2).select(
        F.lit("x").alias("path"), F.lit("x").alias("key"), F.try_parse_json(F.element_at(
            F.array(*[F.lit(json.dumps(v)) for v in values]), (F.col("id") % 6 + 1).cast("int"))).alias("value"))
    counts = document_profile._path_counts(fields.withColumn("json_type", document_profile._kind(F.col("value"))))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.rfind("Sort ") < plan.find("MapInArrow")  # children come last
    assert {r.json_type: (r.n, r.empty, r.example) for r in counts.collect()} == {
        "string": (40_000, 10_000, "a"), "null": (10_000, 10_000, None), "integer": (10_000, 0, "1")}


def _page(*blocks, head=""):
    return head + "".join(f'<script type="application/ld+json">{b}</script>' for b in blocks)


def _pages(spark, htmls):
    return spark.createDataFrame([(str(i), "h", f"u{i}", 200, h, None, datetime(2020, 1, 1 + i)) for i, h in enumerate(htmls)],
                                 "product_id string, host string, source_url string, http_status int, html string, error string, crawled_at timestamp")
