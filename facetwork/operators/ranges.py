"""Find the range that holds each position, for any number of ranges and positions.

Ranges and positions are dealt together into strips: stretches of the position
axis that hold about as many rows each.  Within a strip all rows are sorted
once, and every position takes the last range that starts at or before it.  A
range that crosses the edge of a strip is copied into the next one, which makes
one copy an edge at most, as ranges do not overlap.  So there is one shuffle,
of every row once, however long the ranges are and wherever they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a strip holds on average; its edges are drawn from every SAMPLED_ONE_IN-th position.
ROWS_PER_STRIP = 200_000
SAMPLED_ONE_IN = 20_000


def strip_edges(positions: DataFrame, rows_per_strip: int, sampled_one_in: int) -> list[str]:
    """Sorted positions that cut a one-column table of positions into strips.

    The same positions always give the same edges.  The driver gets one text
    for every `sampled_one_in` distinct positions.
    """
    position = F.col(positions.columns[0])
    drawn = positions.where(F.pmod(F.xxhash64(position), F.lit(sampled_one_in)) == 0).distinct().collect()
    step = max(1, rows_per_strip // sampled_one_in)
    return sorted(r[0] for r in drawn)[step - 1::step]


def strip_of(position: Column, edges: list[str]) -> Column:
    """How many edges lie at or below a position, found by halving."""
    if not edges:
        return F.lit(0)
    table = F.split(F.lit(",".join(edges)), ",")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(edges).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= position, at + step).otherwise(at))


def locate_in_ranges(points: DataFrame, position: Column, ranges: DataFrame, name: str) -> DataFrame:
    """Add column `name`: the `value` of the range that holds a row's position, else NULL.

    `ranges` has text columns `low` and `high`, both inclusive, and a `value`;
    positions and bounds are texts of one width without commas, compared as
    texts.  Ranges should not overlap: of those that start at or before a
    position only the last one is looked at.  Of equal ranges one is taken.
    Ranges that end before they start, or lack a bound, hold nothing.  Points
    are best distinct: all rows of one position are sorted by one task.
    """
    columns = [F.col(f"`{c}`") for c in points.columns]
    points = points.select(F.struct(*columns).alias("row"), position.alias("low")).checkpoint()
    ranges = ranges.where("low <= high").select("low", "high", "value")
    placed = points.where("low IS NOT NULL")
    edges = strip_edges(placed.select("low").union(ranges.select("low")), ROWS_PER_STRIP, SAMPLED_ONE_IN)
    first, last = strip_of(F.col("low"), edges), strip_of(F.col("high"), edges)
    value_type, row_type = ranges.schema["value"].dataType, points.schema["row"].dataType
    both = ranges.select(F.explode(F.sequence(first, last)).alias("strip"), "low", F.struct("high", "value").alias("range"),
                         F.lit(None).cast(row_type).alias("row")).unionByName(
        placed.select(first.alias("strip"), "low", F.lit(None).cast(f"struct<high:string,value:{value_type.simpleString()}>").alias("range"), "row"))
    # NULLs sort first, so a range comes before the points at its start.
    so_far = Window.partitionBy("strip").orderBy("low", F.col("row").isNotNull(), "range.high").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("range", F.last("range", ignorenulls=True).over(so_far)).where(F.col("row").isNotNull())
    located = found.select("row.*", F.when(F.col("range.high") >= F.col("low"), F.col("range.value")).alias(name))
    return located.union(points.where("low IS NULL").select("row.*", F.lit(None).cast(value_type).alias(name)))
