"""Names for working columns beside a user's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(df: DataFrame, *stems: str) -> list[str]:
    """One name for each stem that no column of the table has, in any letter case."""
    taken = {c.lower() for c in df.columns}
    names = []
    for stem in stems:
        while stem.lower() in taken:
            stem = f"{stem}_"
        taken.add(stem.lower())
        names.append(stem)
    return names
