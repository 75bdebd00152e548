"""Device type, bot flag and screen size from user agent and resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEVICE_TYPES = ("Mobile", "Tablet", "Desktop", "Unknown")
_BOT = "bot|crawler|spider|headless|slurp"


def device_type(user_agent: Column) -> Column:
    """Tablet, Mobile, Desktop, or Unknown for a NULL agent (first rule wins)."""
    ua = F.lower(user_agent)
    return (
        F.when(ua.isNull(), "Unknown")
        .when(ua.rlike(r"ipad|tablet|kindle|silk|sm-t\d"), "Tablet")
        .when(ua.contains("android") & ~ua.contains("mobi"), "Tablet")
        .when(ua.rlike("mobi|iphone|ipod|android|windows phone"), "Mobile")
        .otherwise("Desktop")
    )


def is_bot(user_agent: Column) -> Column:
    """Bot flag from the agent text; a NULL agent is not a bot."""
    return F.coalesce(F.lower(user_agent).rlike(_BOT), F.lit(False))


def screen_width(resolution: Column) -> Column:
    """Integer before the first 'x' of 'WxH', NULL when missing or not an integer."""
    return _resolution_part(resolution, 0)


def screen_height(resolution: Column) -> Column:
    """Integer after the first 'x' of 'WxH', NULL when missing or not an integer."""
    return _resolution_part(resolution, 1)


def _resolution_part(resolution: Column, i: int) -> Column:
    part = F.get(F.split(resolution, "x", 2), i)
    return F.when(part.rlike(r"^[+-]?[0-9]+\z"), part.try_cast("bigint"))
