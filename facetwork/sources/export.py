"""Key-ordered export of tables to gzip JSON Lines parts, resumable by manifest.

The keys still to export are cut into stretches of many parts each.  One after
the other they are range-partitioned by key, sorted, and written as files of at
most `part_size` rows (gzip files are not splittable, so parts stay bounded);
tables that landed in key order are read in pieces, too, as file statistics
rule out the rest.  What was written is then read back and counted per part: the
manifest says what is in the files, not what was meant to be.  It is saved after
every stretch, so a stop costs one stretch at most.  A write that a stop left
half done was never committed; the next run passes over it and writes the same
rows into a folder of its own.  One that was committed but not yet counted is
counted by the next run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwork.operators.ranges import strip_edges
from facetwork.sources.sinks import path_exists, read_current, write_next_version

MANIFEST_SCHEMA = (
    "table_name string, last_id string, parts bigint, exported bigint, source bigint, status string, done boolean"
)
PART_SCHEMA = "folder string, part string, rows bigint, last_id string"
DEFAULT_PART_SIZE = 1_000_000
# Parts that are written between two savings of the manifest.
PARTS_PER_STRETCH = 100


def empty_manifest(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MANIFEST_SCHEMA)


def read_manifest(spark: SparkSession, target_dir: str, table_name: str) -> DataFrame:
    """The saved manifest of a table in a target folder, or an empty one."""
    return read_current(spark, f"{target_dir.rstrip('/')}/_manifest/{table_name}", MANIFEST_SCHEMA)


def exported_parts(spark: SparkSession, target_dir: str, table_name: str) -> DataFrame:
    """Every counted part of a table: its folder, file, rows and greatest key."""
    return read_current(spark, f"{target_dir.rstrip('/')}/_parts/{table_name}", PART_SCHEMA)


def _count_parts(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Rows and greatest key of every file of a committed folder."""
    lines = spark.read.text(folder).select(F.input_file_name().alias("part"), F.get_json_object("value", f"$.{key}").alias("key"))
    return lines.groupBy("part").agg(F.count("*").alias("rows"), F.max("key").alias("last_id")) \
        .select(F.lit(folder).alias("folder"), "part", "rows", "last_id")


def export_table(df: DataFrame, table_name: str, key: str, target_dir: str, manifest: DataFrame | None = None,
                 part_size: int = DEFAULT_PART_SIZE, parts_per_stretch: int = PARTS_PER_STRETCH) -> DataFrame:
    """Export the rows after the manifest's last key and return the updated manifest row.

    Without a manifest, the one saved in the target folder counts.  A first
    export holds all rows, those without a key first; later ones hold rows
    with greater keys.  A table marked done is skipped.
    """
    spark = df.sparkSession
    target = target_dir.rstrip("/")
    manifest = read_manifest(spark, target, table_name) if manifest is None else manifest
    prev = manifest.filter(F.col("table_name") == table_name).first()
    if prev and prev.done:
        return spark.createDataFrame([tuple(prev)], MANIFEST_SCHEMA)
    last_id, parts, exported = (prev.last_id, prev.parts, prev.exported) if prev else (None, 0, 0)

    source = df.count()
    stretch_rows = part_size * parts_per_stretch
    ends = strip_edges(_after(df, key, last_id).select(key), stretch_rows, max(1, stretch_rows // 20))
    for end in [*ends, None]:
        rest = _after(df, key, last_id)
        rest = rest if end is None else rest.filter(F.col(key).isNull() | (F.col(key) <= end))
        todo = rest.count()
        if not todo:
            continue
        # Folders are named by their first part, so parts keep counting up.
        attempt, folder = 1, f"{target}/{table_name}/from_part={parts + 1:08d}"
        while path_exists(spark, f"{folder}/attempt={attempt}") and not path_exists(spark, f"{folder}/attempt={attempt}/_SUCCESS"):
            attempt += 1
        folder = f"{folder}/attempt={attempt}"
        if not path_exists(spark, folder):
            rest.repartitionByRange(math.ceil(todo / part_size), F.col(key)).sortWithinPartitions(key) \
                .write.option("maxRecordsPerFile", part_size).option("compression", "gzip").json(folder)
        written = _count_parts(spark, folder, key).checkpoint()
        known = exported_parts(spark, target, table_name).filter(F.col("folder") != folder)
        write_next_version(known.union(written), f"{target}/_parts/{table_name}")
        n, rows, top = written.agg(F.count("*"), F.sum("rows"), F.max("last_id")).first()
        parts, exported, last_id = parts + n, exported + rows, top if top is not None else last_id
        if end is not None:
            _save_manifest(spark, target, (table_name, last_id, parts, exported, source, "MISMATCH", False))
    return _save_manifest(spark, target, (table_name, last_id, parts, exported, source, "OK" if exported == source else "MISMATCH", True))


def _after(df: DataFrame, key: str, last_id: str | None) -> DataFrame:
    return df if last_id is None else df.filter(F.col(key) > last_id)


def _save_manifest(spark: SparkSession, target: str, row: tuple) -> DataFrame:
    saved = spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1)
    write_next_version(saved, f"{target}/_manifest/{row[0]}")
    return saved


def reconcile_counts(table_name: str, source: DataFrame, exported: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows of a table at its source, in the exported files and at the target, and whether they agree."""
    counts = {"source_rows": source, "exported_rows": exported, "loaded_rows": loaded}
    rows = [df.agg(F.count("*").alias("n")).select(F.lit(name).alias("place"), "n") for name, df in counts.items()]
    out = rows[0].union(rows[1]).union(rows[2]).agg(*[
        F.max(F.when(F.col("place") == name, F.col("n"))).alias(name) for name in counts])
    same = (F.col("source_rows") == F.col("exported_rows")) & (F.col("source_rows") == F.col("loaded_rows"))
    return out.select(F.lit(table_name).alias("table_name"), *counts, F.when(same, "OK").otherwise("MISMATCH").alias("status"))
