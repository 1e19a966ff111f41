"""Column expressions for classifying requests by IP address and user agent."""

from collections.abc import Sequence
from functools import reduce
from ipaddress import IPv4Network
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Networks that generate internal traffic rather than customer traffic.
INTERNAL_NETWORKS = ("127.0.0.1", "10.0.0.0/8", "172.16.0.0/12", "191.0.0.0/24")

# User agent substrings that identify crawlers.
CRAWLER_TOKENS = (
    "boto",
    "spider",
    "googlebot",
    "baidspider",
    "yeti",
    "yahoo",
    "tumbir",
    "mj12bot",
    "yadex",
    "bot",
    "semrushbot",
    "adsbot",
    "facebot",
    "robots",
)

OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_PATTERN = rf"\A{OCTET_PATTERN}(\.{OCTET_PATTERN}){{3}}\z"


def _any_of(conditions: Sequence[Column]) -> Column:
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))


def ipv4_to_long(ip: Column) -> Column:
    """Convert an IPv4 address to a `bigint`; return null for IPv6, padded or malformed input."""
    prefixes = [F.substring_index(ip, ".", count) for count in (1, 2, 3, 4)]
    octets = [
        F.substring_index(prefix, ".", -1).try_cast("bigint") for prefix in prefixes
    ]
    return F.when(
        ip.rlike(IPV4_PATTERN), reduce(lambda acc, octet: acc * 256 + octet, octets)
    )


def in_networks(ip: Column, networks: Sequence[str]) -> Column:
    """Return whether `ip` is in any of the CIDR blocks; false for null or invalid IPv4 input."""
    blocks = [IPv4Network(network, strict=False) for network in networks]

    def in_any_block(address: Column) -> Column:
        return _any_of(
            [address.between(int(block[0]), int(block[-1])) for block in blocks]
        )

    # Bind the address to a lambda argument so it is parsed once rather than for every range bound.
    return F.exists(F.array(ipv4_to_long(ip)), in_any_block)


def names_crawler(agent: Column, tokens: Sequence[str] = CRAWLER_TOKENS) -> Column:
    """Return whether the user agent contains a crawler token, ignoring case; false for null.

    Tokens that contain another token, as `googlebot` contains `bot`, are skipped as redundant.
    """
    agent_lower = F.lower(agent)
    minimal_tokens = [
        t for t in tokens if not any(other in t and other != t for other in tokens)
    ]
    return _any_of([agent_lower.contains(token) for token in minimal_tokens])


def inside_crawler_token(
    agent: Column, tokens: Sequence[str] = CRAWLER_TOKENS
) -> Column:
    """Return whether the entire user agent is a substring of a crawler token; false for null.

    For example, `ads` and the empty string both match.
    """
    agent_lower = F.lower(agent)
    return _any_of([F.lit(token).contains(agent_lower) for token in tokens])
