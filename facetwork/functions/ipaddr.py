"""IP text to a fixed-width address and its global-reachability status.

Addresses are 32 lower-case hex digits (128 bits); IPv4 is written in its
IPv4-mapped IPv6 form ::ffff:a.b.c.d, so one string comparison orders and
range-checks both families.  Parsing and classification are native column
expressions: no Python runs per row.
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetwork.functions.text import trim_unicode

V4_MAPPED_PREFIX = "00000000000000000000ffff"

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"

# IANA special-purpose address blocks that are not globally reachable, as the
# Python 3.13 standard library judges them (is_global is False inside them).
NON_GLOBAL_V4 = (
    "0.0.0.0/8", "10.0.0.0/8", "100.64.0.0/10", "127.0.0.0/8", "169.254.0.0/16",
    "172.16.0.0/12", "192.0.0.0/24", "192.0.0.170/31", "192.0.2.0/24", "192.168.0.0/16",
    "198.18.0.0/15", "198.51.100.0/24", "203.0.113.0/24", "240.0.0.0/4", "255.255.255.255/32",
)
# Globally reachable exceptions inside the blocks above.
GLOBAL_EXCEPTIONS_V4 = ("192.0.0.9/32", "192.0.0.10/32")
NON_GLOBAL_V6 = (
    "::1/128", "::/128", "64:ff9b:1::/48", "100::/64", "2001::/23", "2001:db8::/32",
    "2002::/16", "fc00::/7", "fe80::/10",
)
GLOBAL_EXCEPTIONS_V6 = (
    "2001:1::1/128", "2001:1::2/128", "2001:3::/32", "2001:4:112::/48", "2001:20::/28", "2001:30::/28",
)


def _hex_bounds(cidr: str) -> tuple[str, str]:
    net = ipaddress.ip_network(cidr)
    if net.version == 4:
        lo = int(ipaddress.IPv6Address("::ffff:" + str(net.network_address)))
        hi = int(ipaddress.IPv6Address("::ffff:" + str(net.broadcast_address)))
    else:
        lo, hi = int(net.network_address), int(net.broadcast_address)
    return f"{lo:032x}", f"{hi:032x}"


def _let(value: Column, body) -> Column:
    """Evaluate `value` once and hand it to `body`.

    Binding an intermediate value through a one-element ``transform`` keeps
    the expression tree linear: Catalyst would otherwise copy the (large)
    parsing expression into every place that uses it.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _ranges_literal(cidrs: tuple[str, ...]) -> Column:
    return F.array(*[
        F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
        for lo, hi in (_hex_bounds(c) for c in cidrs)
    ])


def _in_any(addr: Column, cidrs: tuple[str, ...]) -> Column:
    return F.exists(_ranges_literal(cidrs), lambda r: (addr >= r["lo"]) & (addr <= r["hi"]))


def _byte_hex(part: Column) -> Column:
    return F.lpad(F.lower(F.hex(part.cast("int"))), 2, "0")


def _ipv4_hex(v4: Column, sep: str = "") -> Column:
    """Eight hex digits of dotted IPv4 text already known to be valid."""
    return _let(F.split(v4, r"\."), lambda p: F.concat(
        _byte_hex(p[0]), _byte_hex(p[1]), F.lit(sep), _byte_hex(p[2]), _byte_hex(p[3])))


def _groups_valid(groups: Column) -> Column:
    return F.forall(groups, lambda g: g.rlike(r"^[0-9a-f]{1,4}\z"))


def _groups_hex(groups: Column) -> Column:
    return F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), "")


def _split_groups(text: Column) -> Column:
    return _let(text, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, ":", -1)))


def _expand_groups(e: Column) -> Column:
    """Hex of colon-separated groups with at most one '::'; NULL when malformed."""
    def from_halves(h: Column) -> Column:
        def with_groups(lg: Column, rg: Column) -> Column:
            n_given = F.size(lg) + F.size(rg)
            return F.when(
                (F.size(h) == 2) & (n_given <= 7) & _groups_valid(lg) & _groups_valid(rg),
                F.concat(_groups_hex(lg), F.repeat(F.lit("0000"), 8 - n_given), _groups_hex(rg)),
            )
        compressed = _let(_split_groups(h[0]), lambda lg: _let(_split_groups(F.get(h, 1)), lambda rg: with_groups(lg, rg)))
        full = _let(F.split(e, ":", -1), lambda g: F.when(
            (F.size(h) == 1) & (F.size(g) == 8) & _groups_valid(g), _groups_hex(g)))
        return F.coalesce(compressed, full)
    return _let(F.split(e, "::", -1), from_halves)


def _ipv6_hex(s: Column) -> Column:
    """32 hex digits of IPv6 text in any standard form, NULL when unreadable."""
    def with_body(body: Column) -> Column:
        def with_tail(tail: Column) -> Column:
            expanded = F.when(
                body.contains("."),
                F.when(tail.rlike(IPV4_PATTERN),
                       F.concat(F.regexp_replace(body, r"[^:]*$", ""), _ipv4_hex(tail, ":"))),
            ).otherwise(body)
            ok = body.rlike(r"^[0-9a-f:.]+\z") & body.contains(":")
            return F.when(ok, _let(expanded, _expand_groups))
        return _let(F.regexp_extract(body, r":([^:]*)$", 1), with_tail)
    return _let(F.regexp_replace(s, r"%.*$", ""), with_body)  # a zone index such as %eth0 is dropped


def ip_to_address(ip: Column) -> Column:
    """Trimmed IPv4 or IPv6 text as 32 lower-case hex digits; NULL when unreadable.

    IPv4 needs four decimal parts 0-255 without leading zeros.  IPv6 accepts
    full, compressed ('::') and embedded-IPv4 forms in either letter case.
    """
    return _let(F.lower(trim_unicode(ip)), lambda s: (
        F.when(s.rlike(IPV4_PATTERN), F.concat(F.lit(V4_MAPPED_PREFIX), _ipv4_hex(s)))
        .otherwise(_ipv6_hex(s))
    ))


def is_v4_mapped(address: Column) -> Column:
    return F.substring(address, 1, 24) == V4_MAPPED_PREFIX


def ip_status(address: Column) -> Column:
    """'INVALID' (unreadable), 'NON_GLOBAL' (special-purpose) or 'GLOBAL'.

    IPv4-mapped addresses are judged by their IPv4 part.
    """
    def status(a: Column) -> Column:
        v4_non_global = _in_any(a, NON_GLOBAL_V4) & ~_in_any(a, GLOBAL_EXCEPTIONS_V4)
        v6_non_global = _in_any(a, NON_GLOBAL_V6) & ~_in_any(a, GLOBAL_EXCEPTIONS_V6)
        non_global = F.when(is_v4_mapped(a), v4_non_global).otherwise(v6_non_global)
        return F.when(a.isNull(), "INVALID").when(non_global, "NON_GLOBAL").otherwise("GLOBAL")
    return _let(address, status)


def is_valid_ip_text(ip: Column) -> Column:
    """Untrimmed IP text is a readable IPv4 or IPv6 address (no surrounding spaces)."""
    return (trim_unicode(ip) == ip) & ip_to_address(ip).isNotNull()
