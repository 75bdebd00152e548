"""Properties: rules agree with a plain-Python statement; results ignore row order and partitioning."""

import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from facetwork.functions.prices import parse_price
from facetwork.functions.text import clean_string, normalize_id
from facetwork.plans.warehouse import RawInputs, Warehouse
from tests.helpers import evaluate


def price_rule(s):
    if s is None:
        return None
    kept = re.sub(r"[^0-9.,]", "", s.replace("٫", ","))
    text = kept.replace(".", "").replace(",", ".") if re.search(r",[0-9]{1,2}$", kept) else kept.replace(",", "")
    if not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", text):
        return None
    try:
        d = Decimal(text).quantize(Decimal("1e-9"), rounding="ROUND_HALF_UP")
    except InvalidOperation:
        return None
    return d if d < Decimal(10) ** 15 else None


PRICE_TEXT = st.text(alphabet="0123456789.,'٫ -€$abc", max_size=14)


@settings(max_examples=6, deadline=None)
@given(st.lists(PRICE_TEXT, min_size=40, max_size=40))
def test_price_parsing_matches_the_rule(spark, values):
    got = evaluate(spark, parse_price, values)
    for v, g in zip(values, got):
        want = price_rule(v)
        assert (g is None and want is None) or (g is not None and want is not None and g.compare(want) == 0), v


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=" \t -0.1a 　", max_size=8), min_size=40, max_size=40))
def test_cleaning_matches_the_rule(spark, values):
    cleaned = evaluate(spark, clean_string, values)
    ids = evaluate(spark, normalize_id, values)
    for v, c, i in zip(values, cleaned, ids):
        t = v.strip(" \t 　")
        assert c == (None if t in ("", "-") else t), repr(v)
        assert i == re.sub(r"\.0*$", "", t), repr(v)


def test_fact_ignores_row_order_and_partitioning(spark, sf001):
    inp = RawInputs.read(spark, sf001)
    base = sorted(map(tuple, Warehouse(inp, "s").fact_sales_order_detail.collect()))
    shuffled = RawInputs(inp.raw_events.repartition(13).orderBy(F.xxhash64("event_id", "_run_id")),
                         inp.raw_ip_locations.repartition(3), inp.raw_products.coalesce(1),
                         inp.store_currency, inp.exchange_rates)
    assert sorted(map(tuple, Warehouse(shuffled, "s").fact_sales_order_detail.collect())) == base


def test_loading_twice_changes_nothing(spark, sf001):
    inp = RawInputs.read(spark, sf001)
    twice = RawInputs(inp.raw_events.unionByName(inp.raw_events), inp.raw_ip_locations.unionByName(inp.raw_ip_locations),
                      inp.raw_products.unionByName(inp.raw_products), inp.store_currency, inp.exchange_rates)
    a = sorted(map(tuple, Warehouse(inp, "s").fact_sales_order_detail.collect()))
    b = sorted(map(tuple, Warehouse(twice, "s").fact_sales_order_detail.collect()))
    assert a == b
