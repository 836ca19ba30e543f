"""Composable sequence fingerprints based on polynomial rolling hashes.

A fingerprint is the sum of ``hash(item) * base ** position`` over a sequence, modulo a prime. Together with the
sequence length this forms a monoid: shifting a sequence multiplies its fingerprint by a power of the base, and
concatenation adds the shifted fingerprints. Each lane has its own base and item hashes, and contributes 31 bits.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, xxhash64

PRIME = 2**31 - 1


def _power(lane: int, exponent: str) -> Column:
    """Raise the lane's base to a possibly negative SQL expression modulo ``PRIME``, one hex digit at a time."""
    base = random.Random(lane).randrange(2, PRIME)
    product = "1L"
    for shift in range(0, PRIME.bit_length(), 4):
        powers = ", ".join(
            f"{pow(base, digit << shift, PRIME)}L" for digit in range(16)
        )
        digit = f"int(shiftright(pmod({exponent}, {PRIME - 1}), {shift}) & 15)"
        product = f"({product} * array({powers})[{digit}] % {PRIME})"
    return expr(product)


def term(lane: int, item_col: str, position_col: str) -> Column:
    """Return the polynomial term for an item at a position. Sums of terms can defer modular reduction until used."""
    return (
        pmod(xxhash64(lit(lane), item_col), lit(PRIME))
        * _power(lane, position_col)
        % PRIME
    )


def to_fingerprint(term_sum: Column) -> Column:
    """Reduce a sum of terms modulo ``PRIME`` to get its fingerprint."""
    return (term_sum % PRIME).cast("int")


def joined(lane: int, prefix_hash: Column, suffix_hash: Column, shift: str) -> Column:
    """Return the fingerprint of a prefix concatenated with a suffix, offsetting the suffix positions by ``shift``."""
    return to_fingerprint(prefix_hash + suffix_hash % PRIME * _power(lane, shift))
