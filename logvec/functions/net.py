"""Address tests."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal octet 0-255 without leading zeros.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


@lru_cache(maxsize=64)
def cidr_pattern(cidr: str) -> str:
    """A regular expression matching exactly the dotted IPv4 texts inside ``cidr``.

    Octets fully inside the prefix are literals, octets outside it are any
    octet, and a partly fixed octet lists its allowed values.
    """
    base, _, bits = cidr.partition("/")
    octets = [int(o) for o in base.split(".")]
    if len(octets) != 4 or not all(0 <= o <= 255 for o in octets):
        raise ValueError(f"not an IPv4 network: {cidr!r}")
    prefix = int(bits) if bits else 32
    parts = []
    for k, value in enumerate(octets):
        fixed = min(max(prefix - 8 * k, 0), 8)
        if fixed == 8:
            parts.append(str(value))
        elif fixed == 0:
            parts.append(_OCTET)
        else:
            low = value & (0xFF << (8 - fixed)) & 0xFF
            allowed = range(low, low + (1 << (8 - fixed)))
            parts.append("(?:" + "|".join(str(v) for v in allowed) + ")")
    return "^" + r"\.".join(parts) + r"\z"


def network_size(cidr: str) -> int:
    """How many addresses ``cidr`` holds."""
    return 1 << (32 - int(cidr.partition("/")[2] or 32))


def ipv4_in_network(address: Column, cidr: str) -> Column:
    """True when ``address`` is dotted IPv4 text inside ``cidr``; false otherwise.

    The address must be four decimal octets of 0 to 255 without leading zeros;
    anything else (names, IPv6, padding, a trailing newline) is outside.
    """
    return F.coalesce(address.rlike(cidr_pattern(cidr)), F.lit(False))
