from datetime import date, datetime, timezone
from decimal import Decimal

import ipaddress

from pyspark.sql import functions as F

from facetwork.functions.categories import category_group
from facetwork.functions.devices import device_type, is_bot, screen_height, screen_width
from facetwork.functions.ipaddr import ip_status, ip_to_address
from facetwork.functions.keys import pseudonymize, surrogate_key
from facetwork.functions.prices import money, parse_price
from facetwork.functions.text import clean_string, is_integer_text, normalize_id, number_or_null
from facetwork.functions.timefn import epoch_seconds_to_timestamp, utc_text_to_timestamp
from facetwork.functions.web import is_test_store, store_domain, url_host
from tests.helpers import evaluate


def test_clean_string(spark):
    assert evaluate(spark, clean_string, [" a ", "", " - ", "--", None, " b\t"]) == ["a", None, None, "--", None, "b"]


def test_normalize_id(spark):
    assert evaluate(spark, normalize_id, ["1001.0", "1001.00", "1001.50", "1000", " 1001.0 ", "", "1001."]) == [
        "1001", "1001", "1001.50", "1000", "1001", "", "1001"]


def test_store_domain_and_test_shops(spark):
    urls = ["https://WWW.Shop.example:8443/x", "HTTP://www.shop.example/", "http://stage.shop.example/a",
            "https://dev.shop.example", "https://dev3.shop.example", "https://shop.local/x",
            "https://test.shop.example/", "https://developer.shop.example/", "ftp://x.example", None]
    got = evaluate(spark, store_domain, urls)
    assert got == ["www.shop.example", None, "stage.shop.example", "dev.shop.example", "dev3.shop.example",
                   "shop.local", "test.shop.example", "developer.shop.example", None, None]
    flags = evaluate(spark, lambda c: is_test_store(store_domain(c)), urls[:8])
    assert flags == [False, None, True, True, True, True, False, False]


def test_url_host(spark):
    got = evaluate(spark, url_host, ["https://User@WWW.A.example:8080/p?q", "http://b.example", "nonsense", ""])
    assert got == ["www.a.example", "b.example", None, None]


def test_parse_price(spark):
    cases = {
        "1.234,56": Decimal("1234.56"), "1,234.56": Decimal("1234.56"), "1'234.56": Decimal("1234.56"),
        "1234٫56": Decimal("1234.56"), "6.589.592,00": Decimal("6589592"), "20,933": Decimal("20933"),
        "12,5": Decimal("12.5"), "1.234": Decimal("1.234"), "-5.00": Decimal("5"),
        "1.234.567": None, "n/a": None, "": None, None: None,
    }
    got = evaluate(spark, parse_price, list(cases))
    for (k, want), g in zip(cases.items(), got):
        assert (g if g is None else g.normalize()) == (want if want is None else want.normalize()), k


def test_line_amount_uses_unrounded_price(spark):
    df = spark.createDataFrame([(3, "1.005")], "q int, p string")
    price = parse_price(F.col("p"))
    r = df.select(money(price).alias("unit"), money(F.col("q").cast("decimal(20,0)") * price).alias("amt")).collect()[0]
    assert r.unit == Decimal("1.01") and r.amt == Decimal("3.02")


def test_category_group(spark):
    got = evaluate(spark, category_group, ["Pearl Earrings", "Ring Set", "Spring Sale", "Pendants", "Bangles",
                                           "Bridal Set", "Sets", "Acasă", None, " HOME ", "Watches"])
    assert got == ["Earrings", "Rings", "Rings", "Necklaces", "Bracelets", "Sets", "Other", "Unknown", "Unknown",
                   "Unknown", "Other"]


def test_device_type_and_bot(spark):
    agents = ["iPad Mobile", "Android 9", "SM-T510 Mobile", "Android 9 Mobile", "iPhone", "Windows NT",
              "HeadlessChrome", None]
    assert evaluate(spark, device_type, agents) == ["Tablet", "Tablet", "Tablet", "Mobile", "Mobile", "Desktop",
                                                    "Desktop", "Unknown"]
    assert evaluate(spark, is_bot, agents) == [False] * 6 + [True, False]


def test_screen_size(spark):
    res = ["1920x1080", "1920", "axb", None]
    assert evaluate(spark, screen_width, res) == [1920, 1920, None, None]
    assert evaluate(spark, screen_height, res) == [1080, None, None, None]


def test_epoch_timestamps(spark):
    got = evaluate(spark, epoch_seconds_to_timestamp, ["1589716800", "1589716800.5", "1.5897168E9", " 12 ", "junk",
                                                       "NaN", "1e30", "0x10", None])

    def utc(*a):
        return datetime(*a, tzinfo=timezone.utc).astimezone().replace(tzinfo=None)
    assert got[0] == utc(2020, 5, 17, 12, 0, 0)
    assert got[1] == utc(2020, 5, 17, 12, 0, 1)
    assert got[2] == utc(2020, 5, 17, 12, 0, 0)
    assert got[3] == utc(1970, 1, 1, 0, 0, 12)
    assert got[4:] == [None] * 5


def test_crawled_at_is_utc(spark):
    got = evaluate(spark, utc_text_to_timestamp, ["2020-06-16 14:17:44.972164", "bad"])
    assert got[0] == datetime(2020, 6, 16, 14, 17, 44, 972164, tzinfo=timezone.utc).astimezone().replace(tzinfo=None)
    assert got[1] is None


def test_integer_text_and_numbers(spark):
    vals = ["12", "+12", "-3", " 12", "1.0", "99999999999999999999", "", None]
    assert evaluate(spark, is_integer_text, vals) == [True, True, True, False, False, False, False, False]
    assert evaluate(spark, number_or_null, ["1.5", "1e3", "1d", "Infinity", "x"]) == [1.5, 1000.0, None, None, None]


def test_keys_are_stable_and_unknown_is_minus_one(spark):
    got = evaluate(spark, surrogate_key, ["a", "a", "b", None])
    assert got[0] == got[1] and got[0] != got[2] and got[0] >= 0 and got[3] == -1
    hashed = evaluate(spark, lambda c: pseudonymize(c, "salt"), ["x", None])
    import hashlib
    assert hashed == [hashlib.sha256(b"saltx").hexdigest(), None]


def _stdlib(ip):
    try:
        a = ipaddress.ip_address(ip.strip())
    except ValueError:
        return None, "INVALID"
    v = int(ipaddress.IPv6Address("::ffff:" + str(a))) if a.version == 4 else int(a)
    return f"{v:032x}", "GLOBAL" if a.is_global else "NON_GLOBAL"


def test_ip_parsing_matches_stdlib(spark):
    import random
    cases = ["01.2.3.4", "unknown", "10.0.0.1", "100.64.0.1", "203.0.113.5", "::1", "::ffff:10.0.0.1", "224.0.0.1",
             "::ffff:8.8.8.8", "8.8.8.8", "2001:db8::1", "2A00::1", "::", "1::", "::1.2.3.4", "1::2::3", ":1::2",
             "1:2:3:4:5:6:7:8:9", "fe80::1%eth0", "192.0.0.9", "256.1.1.1", " 8.8.4.4 ", "1.2.3", "2001:4:112::1",
             "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "", "12345::", "g::1"]
    rnd = random.Random(7)
    for _ in range(200):
        cases.append(str(ipaddress.IPv4Address(rnd.getrandbits(32))) if rnd.random() < 0.5
                     else str(ipaddress.IPv6Address(rnd.getrandbits(128) >> rnd.choice([0, 64, 96]))))
    addrs = evaluate(spark, ip_to_address, cases)
    statuses = evaluate(spark, lambda c: ip_status(ip_to_address(c)), cases)
    for ip, a, s in zip(cases, addrs, statuses):
        assert (a, s) == _stdlib(ip), ip


def test_dim_date_calendar(spark):
    from facetwork.plans.star import dim_date
    orders = spark.createDataFrame([(datetime(2020, 5, 17, 12),), (datetime(2021, 3, 1),)], "order_time timestamp")
    d = {r.full_date: r for r in dim_date(orders).collect() if not r.is_unknown}
    r = d[date(2020, 5, 17)]
    assert (r.date_key, r.day_of_week, r.day_name, r.is_weekend, r.quarter_name) == (20200517, 7, "Sunday", True, "Q2")
    r = d[date(2021, 1, 1)]
    assert (r.week_of_year, r.year, r.year_month) == (53, 2021, "2021-01")
    assert len(d) == 366 + 365


def test_a_line_must_be_one_json_object(spark):
    from facetwork.functions.text import json_object_keys
    lines = ['{"ip":"1"}', ' {"a":[1,{"b":"]"}]}\n', "{}", '{"ip":"1"}],"rest":"read","x":[1', '{"a":1} {"b":2}', '{"a":1},5', '{"a":1', "{'a':1}", "[1]", "5", "", None]
    assert evaluate(spark, json_object_keys, lines) == [["ip"], ["a"], []] + [None] * 9
