"""Event option fields: one list of (label, value) pairs whatever the stored shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PAIR = "struct<option_label:string,value_label:string>"


def normalize_options(events: DataFrame) -> DataFrame:
    """For rows whose payload has an `option` field, the options as an array of pairs.

    An array of objects gives (option_label, value_label) per element; an
    object gives (key, value) per key in document order; any other shape, an
    array with other elements included, gives an empty list.
    """
    v = F.try_variant_get(F.expr("try_parse_json(payload)"), "$.option", "variant")
    kind = F.schema_of_variant(v)
    elements = F.try_variant_get(v, "$", "array<variant>")
    all_objects = F.forall(elements, lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)))
    as_array = F.transform(
        elements,
        lambda e: F.struct(
            F.try_variant_get(e, "$.option_label", "string").alias("option_label"),
            F.try_variant_get(e, "$.value_label", "string").alias("value_label"),
        ),
    )
    # Objects are read from the JSON text, which keeps the document's key order.
    obj_text = F.get_json_object(F.col("payload"), "$.option")
    as_object = F.transform(
        F.map_entries(F.from_json(obj_text, "map<string,string>")),
        lambda kv: F.struct(kv["key"].alias("option_label"), kv["value"].alias("value_label")),
    )
    empty = F.array().cast(f"array<{_PAIR}>")
    options: Column = (
        F.when(kind.startswith("ARRAY") & all_objects, F.coalesce(as_array, empty))
        .when(kind.startswith("OBJECT"), F.coalesce(as_object, empty))
        .otherwise(empty)
    )
    return events.select("event_id", "collection", v.alias("_opt"), options.cast(f"array<{_PAIR}>").alias("options")) \
        .filter(F.col("_opt").isNotNull()).drop("_opt")
