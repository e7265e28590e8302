"""Document fingerprints that add up, from the paragraphs of a text.

Each paragraph stands for a fixed random vector of signs, and a text's
fingerprint is the sum of its paragraphs' vectors modulo a power of two. So the
order of paragraphs does not matter, and a fingerprint follows an edit by
adding the new paragraphs and taking away the old ones, without the rest of the
text. Equal multisets of paragraphs have equal fingerprints. Others differ, but
for a chance of 1 in 2^240 at most. The length of the difference of two
fingerprints tells how much of the texts is not in common.

Everything is an expression of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHES = 4
LANES = 3
LANE_BITS = 20
"""Each number of a fingerprint has three counters of 20 bits, with room for a million paragraphs."""

FIRST_BITS = sum(1 << LANE_BITS * lane for lane in range(LANES))
MODULUS_MASK = (1 << LANE_BITS * LANES) - 1
"""Sums are kept modulo 2^60."""


def paragraphs(text: Column) -> Column:
    """The lines of a text that are not blank; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(line) != "")


def fingerprint(text: Column) -> Column:
    """The text's number of paragraphs, and how many of them have each of 240 hash bits, as 81 numbers."""
    hashes = F.transform(
        paragraphs(text), lambda line: F.array(*[F.xxhash64(F.lit(seed), line) for seed in range(HASHES)])
    )

    def total(hashes: Column, seed: int, bit: int) -> Column:
        def bits(own: Column) -> Column:
            return F.shiftrightunsigned(own[seed], bit).bitwiseAND(F.lit(FIRST_BITS))

        return F.aggregate(hashes, F.lit(0).cast("long"), lambda sum, own: modular(sum + bits(own)))

    def totals(hashes: Column) -> Column:
        sums = [total(hashes, seed, bit) for seed in range(HASHES) for bit in range(LANE_BITS)]
        return F.array(F.size(hashes).cast("long"), *sums)

    # A lambda's argument is computed once, however often it is used.
    return F.transform(F.array(hashes), totals)[0]


def modular(number: Column) -> Column:
    return number.bitwiseAND(F.lit(MODULUS_MASK))


def added(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: modular(x + y))


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: modular(x - y))


def as_text(prints: Column) -> Column:
    """A fixed-length hexadecimal form."""
    return F.array_join(F.transform(prints, lambda x: F.lpad(F.lower(F.hex(x)), LANE_BITS * LANES // 4, "0")), "")


def signs(prints: Column) -> Column:
    """The sum of the paragraphs' signs in each place: bits that are set count 1, others -1."""

    def lanes(number: Column) -> Column:
        counts = [F.shiftright(number, LANE_BITS * i).bitwiseAND(F.lit((1 << LANE_BITS) - 1)) for i in range(LANES)]
        return F.array(*[2 * count - prints[0] for count in counts])

    return F.flatten(F.transform(F.slice(prints, 2, HASHES * LANE_BITS), lanes))


def likeness(a: Column, b: Column) -> Column:
    """About the share of the paragraphs that two fingerprints have in common: 1 for equal ones, 0 for unrelated ones.

    With a, b and c paragraphs in the first, the second and both, it estimates
    2c / (a + b), with a standard error below 0.1. A paragraph that a text
    repeats n times weighs n squared.
    """

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda i, j: i * j), F.lit(0).cast("long"), lambda sum, own: sum + own)

    def compared(signs: Column) -> Column:
        common = 2 * dot(signs["a"], signs["b"])
        ratio = F.try_divide(common, dot(signs["a"], signs["a"]) + dot(signs["b"], signs["b"]))
        # Only texts without a paragraph have no length.
        return F.greatest(F.coalesce(ratio, F.lit(1.0)), F.lit(0.0))

    return F.transform(F.array(F.struct(signs(a).alias("a"), signs(b).alias("b"))), compared)[0]
