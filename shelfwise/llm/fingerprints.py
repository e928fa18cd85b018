"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

A paragraph is hashed, in pieces of up to 64 characters, to a wide vector of
zeros and ones, and a fingerprint is the sum of its vectors modulo powers of
two. It does not depend on the order of the paragraphs, and paragraphs can be
added to it or taken away without the text. Close fingerprints mean that
documents have much in common.

A vector has 120 numbers, packed two to a long with 30 bits each, which hold the
number of pieces of any string: two gigabytes have fewer than 2**30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PIECE = r"[^\n]{1,64}"
_LANE_BITS, _LANES, _SHIFTS, _SEEDS = 30, 2, 30, 2
_ONES = sum(1 << (_LANE_BITS * lane) for lane in range(_LANES))
_MODULUS_MASK = (1 << (_LANE_BITS * _LANES)) - 1


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array of longs, the number of pieces first. Null is as empty."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PIECE), F.lit(0))
    hashes = F.transform(F.sequence(F.lit(1), F.lit(_SEEDS)), lambda seed: F.transform(pieces, lambda piece: F.xxhash64(piece, seed)))

    def total(own: Column, shift: int) -> Column:
        return F.aggregate(own, F.lit(0).cast("long"), lambda held, h: (held + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(_ONES))).bitwiseAND(F.lit(_MODULUS_MASK)))

    sums = F.flatten(F.transform(hashes, lambda own: F.concat(F.array(F.size(own).cast("long")), *(F.array(total(own, s)) for s in range(_SHIFTS)))))
    return sums


def add(one: Column, other: Column) -> Column:
    """The fingerprint of a document that has the paragraphs of both."""
    return F.zip_with(one, other, lambda a, b: (a + b).bitwiseAND(F.lit(_MODULUS_MASK)))


def subtract(one: Column, other: Column) -> Column:
    """The fingerprint of ``one`` after the paragraphs of ``other`` are taken from it."""
    return F.zip_with(one, other, lambda a, b: (a - b).bitwiseAND(F.lit(_MODULUS_MASK)))


def _product(one: Column, other: Column) -> Column:
    """The inner product of two fingerprints, each number taken as its distance from the mean."""
    def lanes(a: Column, b: Column) -> Column:
        mask = F.lit((1 << _LANE_BITS) - 1)
        pairs = [(2 * F.shiftright(a, _LANE_BITS * k).bitwiseAND(mask) - one[0]) * (2 * F.shiftright(b, _LANE_BITS * k).bitwiseAND(mask) - other[0]) for k in range(_LANES)]
        return sum(pairs[1:], pairs[0]).cast("double")

    def part(seed: int) -> Column:
        begin = seed * (_SHIFTS + 1) + 2
        return F.aggregate(F.zip_with(F.slice(one, begin, _SHIFTS), F.slice(other, begin, _SHIFTS), lanes), F.lit(0.0), lambda held, x: held + x)

    return sum((part(seed) for seed in range(1, _SEEDS)), part(0))


def likeness(one: Column, other: Column) -> Column:
    """About the share of pieces that two documents have in common, from 0 to 1; 1 for equal fingerprints."""
    shared = 2 * _product(one, other) / F.nullif(_product(one, one) + _product(other, other), F.lit(0.0))
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(shared, F.lit(0.0)))))


def as_text(vector: Column) -> Column:
    """A fingerprint as one hexadecimal string."""
    return F.lower(F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 15, "0")), ""))
