"""Column expressions shared by the parsers and jobs (all JVM built-ins)."""

from logvec.functions.fields import (bigint_or_null, delimited_field, split_record,
                                     trim_trailing_space)
from logvec.functions.net import ipv4_in_network, network_size
from logvec.functions.times import parse_time, unix_seconds

__all__ = [
    "bigint_or_null", "delimited_field", "split_record", "trim_trailing_space",
    "ipv4_in_network", "network_size", "parse_time", "unix_seconds",
]
