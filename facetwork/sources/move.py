"""Move raw tables through gzip JSON Lines files into new tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwork.sources.export import reconcile_counts
from facetwork.sources.files import DECLARED_COLUMNS, FILE_SUFFIX, as_raw_columns, line_problem
from facetwork.sources.sinks import read_current, versions, write_next_version


def write_lines_files(df: DataFrame, folder: str, part_size: int) -> None:
    """Bring rows as JSON objects, one per line, into a folder as .jsonl.gz files of at most part_size rows.

    Files are written beside the folder and renamed into it once all are
    there.  After a stop, half-written files are passed over and written anew,
    and renaming goes on where it ended.
    """
    spark = df.sparkSession
    aside = f"{folder}-parts"
    if not versions(spark, aside):
        number = max(versions(spark, aside, committed=False), default=0) + 1
        df.write.option("maxRecordsPerFile", part_size).option("compression", "gzip").json(f"{aside}/version={number:06d}")
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(folder)
    fs = target.getFileSystem(conf)
    fs.mkdirs(target)
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{aside}/version={versions(spark, aside)[-1]:06d}")):
        name = status.getPath().getName()
        if name.endswith(".json.gz"):
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(target, name.removesuffix(".json.gz") + FILE_SUFFIX))


def read_lines_files(df: DataFrame, table: str) -> DataFrame:
    """Rows of all files without a bad line, from a table of lines (`value`); a bad line rejects its whole file."""
    lines = df.select(F.input_file_name().alias("file"), F.col("value").alias("record"))
    bad = lines.filter(line_problem(F.col("record"), F.lit(table)).isNotNull()).select("file").distinct()
    return as_raw_columns(lines.join(bad, "file", "left_anti"), table)


def move_table(source: DataFrame, table: str, target_dir: str, part_size: int = 1_000_000) -> DataFrame:
    """Export a raw table, load the files into a new table, and compare the rows at all three places.

    A run over the same folder goes on where an earlier one stopped, and adds
    nothing to a table that is already loaded.
    """
    spark, target = source.sparkSession, target_dir.rstrip("/")
    staged, loaded = f"{target}/staging/{table}/incoming", f"{target}/{table}"
    columns = source.select(*DECLARED_COLUMNS[table])
    if not versions(spark, loaded):
        write_lines_files(columns, staged, part_size)
        write_next_version(read_lines_files(spark.read.text(staged), table), loaded)
    return reconcile_counts(table, source, spark.read.text(staged), read_current(spark, loaded, columns.schema))
