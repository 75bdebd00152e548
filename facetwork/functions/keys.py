"""Pseudonyms for personal data and opaque surrogate keys.

Keys are the first 15 hex digits of SHA-256 of the natural key read as an
integer: non-negative, NULL-preserving (NULL becomes the Unknown key -1) and
identical wherever the same natural key appears, so facts never need a lookup
join to find a dimension key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = -1


def pseudonymize(c: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of salt followed by the value; NULL stays NULL."""
    if not salt:
        raise ValueError("a non-empty salt is required to pseudonymise personal data")
    return F.sha2(F.concat(F.lit(salt), c), 256)


def surrogate_key(natural_key: Column) -> Column:
    """Opaque BIGINT key of a natural key; -1 when the natural key is NULL."""
    k = F.conv(F.substring(F.sha2(natural_key, 256), 1, 15), 16, 10).cast("bigint")
    return F.coalesce(k, F.lit(UNKNOWN_KEY).cast("bigint"))


def joined_key(*parts: Column, sep: str = "|") -> Column:
    """Natural key of several parts, NULL parts written as ''."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
