"""Per-path profile of semi-structured documents.

For every nested path (``a.b``, and ``a[].b`` inside arrays, where only an
array's first element is opened and only when it is an object) the profile
reports the JSON types seen by frequency, the share of documents holding the
path, the share of empty values (NULL, blank or '-') among those, and one
short example with personal-data paths masked.

Documents are opened level by level with ``variant_explode`` and reduced to one
row per path and type before the next level is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXAMPLE_LENGTH = 40
# Keys whose values identify a person; their examples are masked.
PERSONAL_KEYS = ("email_address", "email", "ip", "user_id_db", "user_id", "device_id")
MASK = "***"


def _kind(value: Column) -> Column:
    """JSON type name of a variant."""
    t = F.schema_of_variant(value)
    return (F.when(t == "VOID", "null").when(t == "BOOLEAN", "boolean").when(t == "STRING", "string")
            .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array")
            .when((t == "BIGINT") | t.endswith(",0)"), "integer").otherwise("number"))


def _fields(level: DataFrame) -> DataFrame:
    """(path, key, value) of every field of the objects (prefix, node) of a level."""
    exploded = level.lateralJoin(level.sparkSession.tvf.variant_explode(F.col("node").outer()))
    return exploded.select(F.concat("prefix", "key").alias("path"), "key", "value", _kind(F.col("value")).alias("json_type"))


def _inner_objects(fields: DataFrame) -> DataFrame:
    """The objects one level down: objects themselves, and first elements of arrays."""
    is_array = F.col("json_type") == "array"
    node = F.when(is_array, F.try_variant_get("value", "$[0]", "variant")).otherwise(F.col("value"))
    down = fields.filter(F.col("json_type").isin("object", "array")).select(
        F.concat("path", F.when(is_array, "[].").otherwise(".")).alias("prefix"), node.alias("node"))
    return down.filter(F.schema_of_variant("node").startswith("OBJECT"))


def _counts_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path and type of each batch."""
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["path", "json_type"]).aggregate([("n", "sum"), ("empty", "sum"), ("example", "min")])
        yield from counts.select(["path", "json_type", "n_sum", "empty_sum", "example_min"]).rename_columns(batch.schema.names).to_batches()


def _path_counts(fields: DataFrame) -> DataFrame:
    """Per path and type: fields, empty ones, and the least example.

    Spark sorts all rows of a task to find the least text of each group.  So
    fields are counted batch by batch first, and only those counts are sorted.
    """
    text = F.when(~F.col("json_type").isin("object", "array", "null"), F.try_variant_get("value", "$", "string"))
    empty = (F.col("json_type") == "null") | (F.col("json_type") == "string") & F.trim(text).isin("", "-")
    example = F.when(F.col("key").isin(*PERSONAL_KEYS), F.when(text.isNotNull(), MASK)).otherwise(F.substring(text, 1, EXAMPLE_LENGTH))
    counted = fields.select("path", "json_type", F.lit(1).cast("long").alias("n"), empty.cast("long").alias("empty"),
                            F.when(~empty, example).alias("example")) \
        .mapInArrow(_counts_of_batches, "path string, json_type string, n long, empty long, example string")
    return counted.groupBy("path", "json_type").agg(
        F.sum("n").alias("n"), F.sum("empty").alias("empty"), F.min("example").alias("example"))


def profile_documents(docs: DataFrame, doc_col: str = "payload") -> DataFrame:
    """Per path: types by frequency, percent present, percent empty, one example.

    Texts that are not one JSON object without repeated keys have no paths, but
    count as documents.
    """
    total = docs.count()
    parsed = docs.select(F.lit("").alias("prefix"), F.try_parse_json(doc_col).alias("node"))
    level = parsed.filter(F.schema_of_variant("node").startswith("OBJECT"))
    counts = None
    while True:
        fields = _fields(level)
        here = _path_counts(fields).checkpoint()
        counts = here if counts is None else counts.unionByName(here)
        if here.filter(F.col("json_type").isin("object", "array")).isEmpty():
            break
        level = _inner_objects(fields)
    # A path appears once per document (object keys are unique), so fields count documents.
    by_frequency = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), "json_type")))
    return counts.groupBy("path").agg(
        F.transform(by_frequency, lambda s: s["json_type"]).alias("types"),
        F.round(100.0 * F.sum("n") / F.lit(total), 2).alias("pct_present"),
        F.round(100.0 * F.sum("empty") / F.sum("n"), 2).alias("pct_empty"),
        F.min("example").alias("example"))
