"""Price text in EU, US, Swiss and Arabic formats to an exact decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unrounded price: wide enough for shop prices, nine fraction digits.
PRICE_TYPE = "decimal(24,9)"


def parse_price(c: Column) -> Column:
    """Parse shop price text; NULL when it is not a number.

    The Arabic decimal separator U+066B becomes ',', then every character
    outside [0-9.,] is dropped (so a minus sign is lost).  A value ending in a
    comma and one or two digits is European: dots are thousands separators and
    the comma is the decimal point.  Otherwise commas are thousands separators.
    """
    kept = F.regexp_replace(F.translate(c, "٫", ","), r"[^0-9.,]", "")
    eu = F.translate(F.regexp_replace(kept, r"\.", ""), ",", ".")
    us = F.regexp_replace(kept, ",", "")
    text = F.when(kept.rlike(r",[0-9]{1,2}$"), eu).otherwise(us)
    return F.when(text.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"), text.try_cast(PRICE_TYPE))


def money(c: Column) -> Column:
    """Round half up to cents as DECIMAL(18,2); NULL when it does not fit."""
    return F.round(c, 2).try_cast("decimal(18,2)")
