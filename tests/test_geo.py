"""Range lookup against a brute-force search, and boundary cases."""

import bisect
import ipaddress

from facetwork.operators import geo
from facetwork.sources.tables import read_table


def _hex(ip):
    a = ipaddress.ip_address(ip)
    v = int(ipaddress.IPv6Address("::ffff:" + str(a))) if a.version == 4 else int(a)
    return f"{v:032x}"


def _ranges(spark, rows):
    return spark.createDataFrame(rows, "ip_from string, ip_to string, country_code string, country_name string, "
                                       "region_name string, city_name string, latitude double, longitude double")


def test_boundaries_gaps_and_dashes(spark):
    rows = [
        (_hex("1.0.0.0"), _hex("1.0.0.255"), "AU", "Australia", "-", "-", 1.0, 2.0),
        (_hex("1.0.2.0"), _hex("1.2.255.255"), "-", "-", "-", "-", None, None),
        (_hex("2.0.0.0"), _hex("2.255.255.255"), "FR", "France", "Ile", "-", 3.0, 4.0),
        (_hex("2a00::"), _hex("2a00:ffff:ffff:ffff:ffff:ffff:ffff:ffff"), "DE", "Germany", "Be", "Berlin", 5.0, 6.0),
    ]
    counts = spark.createDataFrame([(ip, 1) for ip in [
        "1.0.0.0", "1.0.0.255", "1.0.1.7", "1.1.1.1", "2.0.0.0", "2.255.255.255", "2a00::1", "2a01::1",
        "10.0.0.1", "bad", "2.100.3.4"]], "ip string, event_count bigint")
    got = {r.ip: (r.geo_status, r.country_code, r.region_name, r.city_name)
           for r in geo.geolocate_ips(counts, _ranges(spark, rows)).collect()}
    assert got["1.0.0.0"] == ("FOUND", "AU", None, None)
    assert got["1.0.0.255"] == ("FOUND", "AU", None, None)
    assert got["1.0.1.7"][0] == "NOT_FOUND"
    assert got["1.1.1.1"] == ("NOT_FOUND", None, None, None)
    assert got["2.0.0.0"] == ("FOUND", "FR", "Ile", None)
    assert got["2.255.255.255"][0] == "FOUND"
    assert got["2.100.3.4"][0] == "FOUND"
    assert got["2a00::1"] == ("FOUND", "DE", "Be", "Berlin")
    assert got["2a01::1"][0] == "NOT_FOUND"
    assert got["10.0.0.1"][0] == "NON_GLOBAL"
    assert got["bad"][0] == "INVALID"


def test_lookup_matches_brute_force(spark, sf001):
    ranges = read_table(spark, sf001, "ip_ranges")
    rows = sorted((r.ip_from, r.ip_to, r.country_code) for r in ranges.collect())
    starts = [r[0] for r in rows]
    ev = spark.read.parquet(f"{sf001}/raw_events.parquet")
    ips = geo.classify_ips(geo.ip_event_counts(ev)).filter("ip_status = 'GLOBAL'")
    located = {r.ip: (r.loc.country_code if r.loc else None) for r in geo.locate_addresses(ips, ranges).collect()}
    checked = 0
    for r in ips.collect():
        i = bisect.bisect_right(starts, r.address) - 1
        want = rows[i][2] if i >= 0 and rows[i][0] <= r.address <= rows[i][1] else None
        assert located[r.ip] == want, r.ip
        checked += 1
    assert checked > 100
