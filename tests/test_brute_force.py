"""Jobs without reference SQL, checked against plain-Python computations on the sample tables."""

import bisect
import ipaddress
import json
from collections import Counter, defaultdict
from decimal import Decimal
from urllib.parse import urlsplit

import pandas as pd
import pytest

from facetwork import jobs


@pytest.fixture(scope="module")
def tables(sf001):
    names = ("raw_events", "raw_ip_locations", "raw_products", "ip_ranges", "fetched_pages")
    return {n: pd.read_parquet(f"{sf001}/{n}.parquet") for n in names}


def _status(ip):
    try:
        a = ipaddress.ip_address(ip.strip())
    except ValueError:
        return None, "INVALID"
    v = int(ipaddress.IPv6Address("::ffff:" + str(a))) if a.version == 4 else int(a)
    return f"{v:032x}", ("GLOBAL" if a.is_global else "NON_GLOBAL")


def _expected_locations(tables):
    ev, rg = tables["raw_events"], tables["ip_ranges"].sort_values("ip_from")
    starts, rows = list(rg.ip_from), list(rg.itertuples(index=False))
    counts = Counter(ip for ip in ev.ip if ip is not None and ip != "")
    out = {}
    for ip, n in counts.items():
        addr, st = _status(ip)
        loc = None
        if st == "GLOBAL":
            i = bisect.bisect_right(starts, addr) - 1
            if i >= 0 and rows[i].ip_from <= addr <= rows[i].ip_to:
                loc = rows[i]
            cc = None if loc is None else (loc.country_code or "").strip()
            st = "FOUND" if loc is not None and cc not in ("", "-") and "INVALID" not in cc.upper() else "NOT_FOUND"
        if st != "FOUND":
            loc = None

        def dash(x):
            return None if x is None or x.strip() in ("", "-") else x
        out[ip] = (None if loc is None else loc.country_code, None if loc is None else dash(loc.region_name),
                   None if loc is None else dash(loc.city_name), n, st)
    return out


def test_enrich_ip_locations(spark, sf001, tables):
    got = {r.ip: (r.country_code, r.region_name, r.city_name, r.event_count, r.geo_status)
           for r in jobs.enrich_ip_locations(spark, sf001).collect()}
    assert got == _expected_locations(tables)


def test_geo_coverage(spark, sf001, tables):
    exp = _expected_locations(tables)
    total = len(tables["raw_events"])
    per = defaultdict(lambda: [0, 0])
    for v in exp.values():
        per[v[4]][0] += 1
        per[v[4]][1] += v[3]
    got = {r.geo_status: r for r in jobs.geo_coverage(spark, sf001).collect()}
    assert set(got) == set(per)
    for st, (ips, events) in per.items():
        r = got[st]
        assert (r.ips, r.events) == (ips, events)
        assert abs(r.ip_share - ips / len(exp)) < 1e-9 and abs(r.event_share - events / total) < 1e-9
        assert r.meets_target == (events / total >= 0.8)


def test_event_conformance(spark, sf001, tables):
    import re
    ev = tables["raw_events"]

    def not_int(x):
        return x is not None and not (re.fullmatch(r"[+-]?[0-9]+", x) and -2**63 <= int(x) < 2**63)
    email = re.compile(r"[^@\s]+@[^@\s]+\.[^@\s]+")
    want = {
        "time_stamp_not_int": sum(map(not_int, ev.time_stamp)),
        "store_id_not_int": sum(map(not_int, ev.store_id)),
        "product_id_not_int": sum(map(not_int, ev.product_id)),
        "user_id_db_not_int": sum(not_int(x) and x != "" for x in ev.user_id_db),
        "ip_invalid": sum(x is not None and (x != x.strip() or _status(x)[1] == "INVALID") for x in ev.ip),
        "email_invalid": sum(x is not None and x != "" and not email.fullmatch(x) for x in ev.email_address),
    }
    assert jobs.event_conformance(spark, sf001).collect()[0].asDict() == want


def test_normalize_options(spark, sf001, tables):
    want = []
    for r in tables["raw_events"].itertuples(index=False):
        d = json.loads(r.payload)
        if "option" not in d:
            continue
        o = d["option"]

        def text(v):
            if v is None:
                return None
            if isinstance(v, str):
                return v
            return json.dumps(v) if isinstance(v, (dict, list)) else str(v).lower() if isinstance(v, bool) else str(v)
        if isinstance(o, list):
            pairs = tuple((text(e.get("option_label")), text(e.get("value_label"))) if isinstance(e, dict) else (None, None)
                          for e in o)
        elif isinstance(o, dict):
            pairs = tuple((k, text(v)) for k, v in o.items())
        else:
            pairs = ()
        want.append((r.event_id, r.collection, pairs))
    got = [(r.event_id, r.collection, tuple((p.option_label, p.value_label) for p in r.options))
           for r in jobs.normalize_options(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def _worklist(tables):
    types = {"view_product_detail", "select_product_option", "select_product_option_quality", "add_to_cart_action",
             "product_detail_recommendation_visible", "product_detail_recommendation_noticed", "back_to_product_action",
             "view_all_recommend", "product_view_all_recommend_clicked"}
    n, url = Counter(), {}
    for r in tables["raw_events"].itertuples(index=False):
        if r.collection in types:
            pid = r.product_id if r.product_id is not None else r.viewing_product_id
            pid = pid.strip() if pid is not None else None
            if not pid:
                continue
            u = r.referrer_url if r.collection == "product_view_all_recommend_clicked" else r.current_url
            n[pid] += 1
            if u:
                url[pid] = max(url.get(pid, u), u)
        elif r.collection == "checkout_success":
            cart = json.loads(r.payload).get("cart_products")
            for item in cart if isinstance(cart, list) else []:
                pid = str(item.get("product_id")) if item.get("product_id") is not None else None
                if pid and pid.endswith(".0"):
                    pid = pid[:-2]
                if pid and pid.strip():
                    n[pid.strip()] += 1
    return {p: (url.get(p), c) for p, c in n.items()}


def test_storefront_hosts_and_summary(spark, sf001, tables):
    wl = _worklist(tables)
    hosts = Counter(urlsplit(u).hostname for u, _ in wl.values() if u and "aurelle" in (urlsplit(u).hostname or ""))
    got = {r.host: r.products for r in jobs.storefront_hosts(spark, sf001).collect()}
    assert got == dict(hosts)
    s = jobs.discovery_summary(spark, sf001).collect()[0]
    top = [h for h, _ in sorted(hosts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]]
    assert (s.unique_products, s.with_url, s.cart_only, s.hosts, s.top_hosts) == (
        len(wl), sum(u is not None for u, _ in wl.values()), sum(u is None for u, _ in wl.values()), len(hosts), top)


def test_dedupe_and_load_laws(spark, sf001, tables):
    p = tables["raw_products"]
    named = p.product_name.notna() & (p.product_name != "")
    got = {r.product_id: r for r in jobs.dedupe_prefer_named(spark, sf001).collect()}
    assert set(got) == set(p.product_id)
    for pid, g in p.groupby("product_id"):
        r = got[pid]
        assert r.attempts == len(g) and r.has_name == bool(named[g.index].any())
        cand = g[named[g.index]] if r.has_name else g
        assert (r.success, r.http_status) in set(zip(cand.success, cand.http_status))
    load = jobs.load_product_catalog(spark, sf001).collect()
    assert len(load) == len({r.product_id for r in load}) == p.product_id.nunique()
    cols = [c for c in load[0].asDict() if not c.startswith("_")]
    rows = {tuple(None if pd.isna(v) else v for v in t) for t in p[cols].itertuples(index=False)}
    for r in load:
        assert tuple(r[c] for c in cols) in rows
        has = bool(named[p.product_id == r.product_id].any())
        assert (r.product_name not in (None, "")) == has
    assert len({r._loaded_at for r in load}) == 1
    again = jobs.load_product_catalog(spark, sf001).drop("_loaded_at").collect()
    assert sorted(map(tuple, again)) == sorted(tuple(v for k, v in r.asDict().items() if k != "_loaded_at") for r in load)


def test_measures_from_mart(spark, sf001):
    mart = jobs.mart_sales(spark, sf001).toPandas()

    def measures(g):
        rev = sum((x for x in g.line_amount_usd if x is not None), Decimal("0"))
        return (rev, g.order_id.nunique(), len(g), g.customer_key.nunique())
    geo = {r.country_code: (r.revenue_usd, r.orders, r.lines, r.customers)
           for r in jobs.revenue_by_geo(spark, sf001).collect() if r.level == "country"}
    want = {k: measures(g) for k, g in mart.groupby(mart.country_code.fillna("<null>"))}
    assert {("<null>" if k is None else k): v for k, v in geo.items()} == want
    prod = jobs.revenue_by_product(spark, sf001).collect()
    for r in prod:
        g = mart[(mart.category_group_name == r.category_group_name) & (mart.product_id == r.product_id)]
        assert (r.revenue_usd, r.orders, r.lines) == measures(g)[:3]
        assert r.quantity == int(g.order_qty.dropna().sum()) and 1 <= r.rank <= 10
    cur = {r.currency_code: (r.revenue_local, r.lines, r.priced_lines) for r in jobs.revenue_by_currency(spark, sf001).collect()}
    for k, g in mart.groupby(mart.currency_code.fillna("<null>")):
        key = None if k == "<null>" else k
        assert cur[key] == (sum((x for x in g.line_amount_local if x is not None), Decimal("0")), len(g),
                            int(g.line_amount_usd.notna().sum()))
    weekly = {r.period: r.lines for r in jobs.revenue_by_time(spark, sf001).collect() if r.grain == "week"}
    iso = Counter(None if pd.isna(d) else "%04d-W%02d" % pd.Timestamp(d).isocalendar()[:2] for d in mart.order_date)
    assert weekly == dict(iso)


def test_ingest_event_files_against_python(spark, sf001):
    import hashlib
    from facetwork.sources.tables import RAW_EVENT_COLUMNS, RAW_IP_LOCATION_COLUMNS, RAW_PRODUCT_COLUMNS
    arr = pd.read_parquet(f"{sf001}/file_arrivals.parquet")
    routes = [("staging/events/incoming/", "events", RAW_EVENT_COLUMNS),
              ("staging/ip_locations/incoming/", "ip_locations", RAW_IP_LOCATION_COLUMNS),
              ("staging/products/incoming/", "products", RAW_PRODUCT_COLUMNS)]
    want = set()
    for (bucket, name, gen), g in arr.groupby(["bucket", "name", "generation"]):
        route = next(((t, cols) for prefix, t, cols in routes if name.startswith(prefix)), None)
        if route is None or not name.endswith(".jsonl.gz"):
            continue
        lines = g.drop_duplicates("line_number")
        ok = True
        for line in lines.line:
            try:
                obj = json.loads(line)
            except ValueError:
                ok = False
                break
            if not isinstance(obj, dict) or set(obj) - set(route[1]):
                ok = False
                break
        if ok:
            lid = hashlib.sha256(f"{bucket}/{name}#{gen}".encode()).hexdigest()[:32]
            want |= {(lid, route[0], n, line) for n, line in zip(lines.line_number, lines.line)}
    got = {(r.load_id, r.target_table, r.line_number, r.record) for r in jobs.ingest_event_files(spark, sf001).collect()}
    assert got == want and len(want) > 0


def test_export_event_documents_reconciles(spark, sf001):
    r = jobs.export_event_documents(spark, sf001).collect()[0]
    assert (r.table_name, r.status, r.done) == ("raw_events", "OK", True)
    assert r.exported == r.source == len(pd.read_parquet(f"{sf001}/raw_events.parquet"))


def test_host_pools_and_fetch_plan(spark, sf001, tables):
    wl = _worklist(tables)
    hosts = Counter(urlsplit(u).hostname for u, _ in wl.values() if u and "aurelle" in (urlsplit(u).hostname or ""))
    observed = [h for h, _ in sorted(hosts.items(), key=lambda kv: (-kv[1], kv[0]))]
    primary = [h for h in jobs.PREFERRED_HOSTS if h in observed] or [jobs.DEFAULT_HOST]
    fallback = [h for h in observed if h not in primary][:10]
    pools = {(r.pool, r.position): r.host for r in jobs.host_pools(spark, sf001).collect()}
    assert pools == {**{("primary", i + 1): h for i, h in enumerate(primary)},
                     **{("fallback", i + 1): h for i, h in enumerate(fallback)}}
    log = tables["fetched_pages"]
    pending = {r.product_id for r in jobs.pending_products(spark, sf001).collect()}
    plan = {r.product_id: r for r in jobs.fetch_plan(spark, sf001).collect()}
    for pid in pending:
        attempts = int((log.product_id == pid).sum())
        if attempts >= 4:
            assert pid not in plan
            continue
        r = plan[pid]
        assert r.attempt == attempts + 1
        assert r.host in (fallback if r.pool == "fallback" else primary)
        assert r.url == f"https://{r.host}/catalog/product/view/id/{pid}"


def test_table_stats_against_files(spark, sf001, tables):
    import os
    got = {r.table_name: (r.row_count, r.size_gb) for r in jobs.table_stats(spark, sf001).collect()}
    for name in ("raw_events", "raw_ip_locations", "raw_products"):
        path = f"{sf001}/{name}.parquet"
        files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs] if os.path.isdir(path) else [path]
        size = sum(os.path.getsize(f) for f in files if f.endswith(".parquet"))
        rows = len(tables[name]) if name in tables else len(pd.read_parquet(path))
        assert got[name] == (rows, size / 1e9)


def test_classify_ips_against_stdlib(spark, sf001, tables):
    trimmed = {ip.strip() for ip in tables["raw_events"].ip if ip is not None and ip.strip() != ""}
    got = {r.ip: (r.address, r.ip_status) for r in jobs.classify_ips(spark, sf001).collect()}
    assert got == {ip: _status(ip) for ip in trimmed}


def test_profile_columns_exact_counts(spark, sf001, tables):
    got = {(r.table_name, r.column_name): r for r in jobs.profile_columns(spark, sf001).collect()}
    for name in ("raw_events", "raw_ip_locations", "raw_products"):
        df = tables[name] if name in tables else pd.read_parquet(f"{sf001}/{name}.parquet")
        for col in df.columns:
            if name == "raw_events" and col == "payload":
                assert (name, col) not in got
                continue
            r = got[(name, col)]
            nulls = int(df[col].isna().sum())
            assert (r.total_rows, r.null_count) == (len(df), nulls)
            assert r.null_pct == round(100.0 * nulls / len(df), 2)
            assert r.blank_count == (int((df[col] == "").sum()) if name == "raw_events" else None)
            exact = df[col].dropna().nunique()
            assert abs(r.distinct_approx - exact) <= (2 if exact < 100 else 0.02 * exact)


def test_jsonld_rows_and_product_flags(spark, sf001, tables):
    pages = tables["fetched_pages"]
    got = jobs.extract_jsonld_products(spark, sf001).collect()
    assert len(got) == int(pages.html.notna().sum())
    ok_ids = {r.product_id for r in jobs.fetch_log(spark, sf001).collect() if r.success}
    for r in got:
        if r.is_product and r.name:
            assert r.product_id in ok_ids or r.product_id in set(pages[pages.http_status != 200].product_id)
        if r.description is not None:
            assert len(r.description) <= 1000 and "  " not in r.description
