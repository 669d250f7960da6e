"""Document fingerprints by one-permutation MinHash, with DataFrame functions only.

Each word shingle is hashed once. The top bits of the hash choose a bin and the least
hash of each bin counts, so sorting the hashes puts every bin's minimum first. Empty
bins take the value of a filled one by densification. The fingerprint keeps the
lowest byte of each bin, and the likeness of two corrects for bytes that agree by chance.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS = 8
BINS = 1 << BIN_BITS
ROUNDS = 12


def held(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, size: int) -> Column:
    """A hash of every run of ``size`` words, or of all words of a shorter text."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")

    def shingles(hashes):
        last = F.greatest(F.size(hashes) - size, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + n) for n in range(size)]))

    return held(F.transform(words, lambda w: F.xxhash64(w)), shingles)


def bin_minima(hashes: Column) -> Column:
    """The lowest byte of each bin's least hash, in bin order; null for an empty bin."""
    number = lambda h: F.shiftright(h, 64 - BIN_BITS).cast("int") + BINS // 2
    nothing = lambda n: F.array_repeat(F.lit(None).cast("int"), n)

    def spread(least):
        def after_gap(h, i):
            before = F.when(i == 0, -1).otherwise(number(F.get(least, i - 1)))
            return F.concat(nothing(number(h) - before - 1), F.array(h.bitwiseAND(F.lit(255)).cast("int")))

        filled = F.flatten(F.transform(least, after_gap))
        return held(filled, lambda f: F.concat(f, nothing(BINS - F.size(f))))

    def first_of_bins(ordered):
        top = lambda h: F.shiftright(h, 64 - BIN_BITS)
        return F.filter(ordered, lambda h, i: ~top(h).eqNullSafe(top(F.get(ordered, i - 1))))

    return held(held(F.sort_array(hashes), first_of_bins), spread)


def densified(bins: Column) -> Column:
    """``bins`` with every empty one filled from another.

    In each round an empty bin looks at one bin that a universal hash of its number and the
    round chooses. What it sees doubles with every round, in an order that is the same for all
    texts, so two texts agree in a filled bin as often as in any other.
    """
    draws = random.Random(1)
    rounds = F.array(*[F.struct(F.lit(draws.getrandbits(32) | 1).alias("a"), F.lit(draws.getrandbits(32)).alias("b")) for _ in range(ROUNDS)])

    def fill(now, r):
        other = lambda i: F.shiftright((i * r["a"] + r["b"]) % (1 << 32), 32 - BIN_BITS).cast("int")
        filled = F.transform(now, lambda x, i: F.coalesce(x, F.get(now, other(i))))
        return F.when(F.exists(now, lambda x: x.isNull()), filled).otherwise(now)

    rest = lambda bins: F.transform(bins, lambda x: F.coalesce(x, F.array_max(bins)))
    done = F.aggregate(rounds, bins, fill)
    return held(done, lambda d: F.when(F.exists(d, lambda x: x.isNull()), rest(d)).otherwise(d))


def fingerprint(text: Column, shingle: int = 5) -> Column:
    """The fingerprint of a text: 256 bytes as 512 hexadecimal digits.

    Texts with the same words, up to letter case and white space, have equal fingerprints.
    A null text counts as empty; all texts without words share one fingerprint.
    """
    digits = F.array(*[F.lit(f"{x:02x}") for x in range(256)])
    bins = densified(bin_minima(shingle_hashes(F.coalesce(text, F.lit("")), shingle)))
    return F.array_join(F.transform(bins, lambda x: F.get(digits, x)), "")


def likeness(left: Column, right: Column) -> Column:
    """The estimated Jaccard similarity of the shingles behind two fingerprints, from 0 to 1; null if one is null.

    Bytes of different minima agree once in 256 times, which the estimate takes off.
    """
    byte = lambda bins, i: F.substring(bins, i + 1, F.lit(1))
    count = lambda a, b: F.aggregate(
        F.sequence(F.lit(0), F.lit(BINS - 1)), F.lit(0), lambda n, i: F.when(byte(a, i) == byte(b, i), n + 1).otherwise(n)
    )
    share = held(F.unhex(left), lambda a: held(F.unhex(right), lambda b: count(a, b))) / BINS
    return F.when(left.isNotNull() & right.isNotNull(), F.greatest(F.lit(0.0), (share - 1 / 256) / (1 - 1 / 256)))
