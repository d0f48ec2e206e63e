"""IPv4 text and CIDR blocks as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal part 0-255 without leading zeros.
_PART = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}\z"


def is_ipv4(text: Column) -> Column:
    """True for dotted IPv4 of four decimal parts 0-255 without leading zeros."""
    return F.coalesce(text.rlike(IPV4_PATTERN), F.lit(False))


def ipv4_to_long(text: Column) -> Column:
    """Address as an unsigned 32-bit number in a bigint; null when the text is not IPv4."""
    parts = F.split(text, r"\.")
    value = F.lit(0).cast("bigint")
    for i in range(4):
        value = value * 256 + F.get(parts, i).cast("bigint")
    return F.when(is_ipv4(text), value)


def long_to_ipv4(v: Column) -> Column:
    """Dotted decimal text of an unsigned 32-bit number."""
    return F.concat_ws(
        ".",
        *[F.shiftright(v, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)],
    )


def cidr_parts(cidr: Column) -> tuple[Column, Column]:
    """(network address as bigint, prefix length) of an ``a.b.c.d/len`` block.

    The address is masked to the prefix, so a block written with host bits set still
    covers the right addresses.
    """
    base = ipv4_to_long(F.split(cidr, "/").getItem(0))
    length = F.split(cidr, "/").getItem(1).cast("int")
    return base.bitwiseAND(prefix_mask(length)), length


def block_size(length: Column) -> Column:
    """Number of addresses in a block of the given prefix length (2 ** (32 - length))."""
    return F.pow(F.lit(2.0), F.lit(32) - length).cast("bigint")


def prefix_mask(length: Column) -> Column:
    """Network mask of a prefix length as an unsigned 32-bit number."""
    return F.lit(0xFFFFFFFF).cast("bigint") - (block_size(length) - 1)
