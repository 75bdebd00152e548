"""Text cleaning and strict type tests for the all-string raw layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white-space character, not only ASCII.
_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Optional sign and decimal digits only: the "integer text" of the profiling rules.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional point, optional exponent; no spaces.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The same, but surrounding white space is tolerated (a value "read as a number").
_NUMBER_TEXT = r"(?U)^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def trim_unicode(c: Column) -> Column:
    """Trim all Unicode white space at both ends (Spark's trim only drops spaces)."""
    return F.regexp_replace(c, _UNICODE_EDGE_SPACE, "")


def clean_string(c: Column) -> Column:
    """Trim, then turn '' and '-' into NULL."""
    t = trim_unicode(c)
    return F.when(t.isin("", "-"), F.lit(None).cast("string")).otherwise(t)


def strip_zero_fraction(c: Column) -> Column:
    """Drop a trailing '.' followed only by zeros: '1001.0' -> '1001', '10.50' unchanged."""
    return F.regexp_replace(c, r"\.0*$", "")


def normalize_id(c: Column) -> Column:
    """Trimmed identifier without a trailing zero fraction ('' stays '')."""
    return strip_zero_fraction(trim_unicode(c))


def is_integer_text(c: Column) -> Column:
    """True for sign-and-digits text that fits in 64 bits; NULL input gives NULL."""
    return c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull()


def number_or_null(c: Column) -> Column:
    """Text read as a finite double, NULL otherwise (no hex, suffixes or NaN)."""
    d = F.when(c.rlike(_NUMBER_TEXT), trim_unicode(c).try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def round_half_away_to_long(d: Column) -> Column:
    """Round a double half away from zero to a BIGINT, NULL when out of range."""
    r = F.round(d, 0)
    return F.when(F.abs(r) < F.lit(9.2e18), r.cast("bigint"))


def blank_to_null(c: Column) -> Column:
    """Turn '' into NULL and keep every other value as it is."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def json_object_keys(c: Column) -> Column:
    """Top-level keys of a text that is one JSON object and nothing more, NULL for any other text."""
    # Parsers stop at the end of the first value, so the text is read as an element before another one:
    # its own digest, which no text can hold, and so none can end the array itself.
    digest = F.sha2(c, 256)
    read = F.from_json(F.concat(F.lit("["), c, F.lit(',"'), digest, F.lit('"]')), "array<string>", {"allowSingleQuotes": "false"})
    return F.when((F.size(read) == 2) & (F.get(read, 1) == digest), F.json_object_keys(c))
