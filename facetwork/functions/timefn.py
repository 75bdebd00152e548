"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetwork.functions.text import number_or_null

# Largest epoch second that a Spark timestamp can hold.
MAX_EPOCH = ((1 << 63) - 1) // 1_000_000


def epoch_seconds_to_timestamp(text: Column) -> Column:
    """Epoch-seconds text (exponents allowed) rounded half away from zero; NULL if not finite."""
    d = number_or_null(text)
    r = F.round(d, 0)
    return F.when(F.abs(r) <= MAX_EPOCH, F.timestamp_seconds(r.cast("bigint")))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("bigint")


def date_key(d: Column) -> Column:
    """yyyyMMdd of a date as BIGINT; NULL date gives -1."""
    k = F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    return F.coalesce(k.cast("bigint"), F.lit(-1).cast("bigint"))


def year_month(d: Column) -> Column:
    """'YYYY-MM' of a date, NULL for NULL."""
    return F.date_format(d, "yyyy-MM")


def utc_text_to_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD[ T]HH:MM:SS[.f]' read as UTC (or its own zone when given)."""
    t = F.regexp_replace(F.trim(text), " ", "T")
    has_zone = t.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    return F.when(has_zone, t.try_cast("timestamp")).otherwise(F.concat(t, F.lit("Z")).try_cast("timestamp"))


def utc_text(ts: Column, fmt: str) -> Column:
    """A timestamp written as text in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)
