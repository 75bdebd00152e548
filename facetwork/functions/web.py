"""Shop host names taken from page URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hosts of non-production shops: stage, dev, dev2, ... and anything under .local.
TEST_STORE_PATTERN = r"^(stage|dev\d*)\.|\.local$"


def store_domain(url: Column) -> Column:
    """Lower-cased host of an http(s) URL; the scheme must be lower case.

    NULL when the URL does not start with http:// or https://.
    """
    host = F.regexp_extract(url, r"^https?://([^/:?#]+)", 1)
    return F.lower(F.when(host != "", host))


def is_test_store(domain: Column, pattern: str = TEST_STORE_PATTERN) -> Column:
    """True for stage, dev and .local shop hosts."""
    return domain.rlike(pattern)


def url_host(url: Column) -> Column:
    """Host name of any URL: lower-cased, without scheme, user info or port."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    no_user = F.regexp_replace(authority, r"^.*@", "")
    host = F.regexp_replace(no_user, r":[0-9]*$", "")
    return F.lower(F.when(host != "", host))
