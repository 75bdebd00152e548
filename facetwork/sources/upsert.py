"""Row-level upserts on Parquet tables, written as new versions.

Parquet has no MERGE, and a path cannot be overwritten while it is read, so
each upsert computes the new table and writes it to a fresh version folder;
readers switch to the new version once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_replace(target: DataFrame, updates: DataFrame, key: str = "product_id") -> DataFrame:
    """Replace whole target rows by key with the update rows; new keys are inserted."""
    kept = target.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)


def upsert_counts(target: DataFrame, updates: DataFrame, key: str = "product_id") -> DataFrame:
    """Inserted (new keys) and modified (existing keys) counts of an upsert."""
    existing = target.select(key).distinct().withColumn("_exists", F.lit(True))
    j = updates.select(key).join(existing, key, "left")
    return j.agg(
        F.count_if(F.col("_exists").isNull()).alias("inserted"),
        F.count_if(F.col("_exists")).alias("modified"),
    )


def upsert_patch(target: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Set only `columns` of matching target rows (a supplied NULL overwrites).

    Target rows without an update stay as they are (repeated rows included);
    updates without a target row are added with all other columns NULL.
    """
    u = updates.select(F.col(key).alias("_ukey"), *[F.col(c).alias(f"_u_{c}") for c in columns]).withColumn(
        "_matched", F.lit(True))
    j = target.withColumn("_t", F.lit(True)).join(u, target[key] == u["_ukey"], "full_outer")
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.coalesce(F.col(key), F.col("_ukey")).alias(key))
        elif c in columns:
            out.append(F.when(F.col("_matched"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)
