"""Calendar results do not depend on the session time zone."""

import pytest

from facetwork import jobs

JOBS = ("dim_date", "fact_sales_order_detail", "usd_revenue_by_country_month", "revenue_by_time",
        "stg_products", "patch_products", "event_time_range")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("name", JOBS)
def test_same_results_in_another_zone(spark, sf001, name):
    utc = _rows(getattr(jobs, name)(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = _rows(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
