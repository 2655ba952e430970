"""Document fingerprints: a homomorphic hash of a text's paragraphs, whatever their order.

Each paragraph is hashed to a wide vector of zeros and ones, and a text's fingerprint is the sum of the vectors, each
place modulo a power of two. So fingerprints are updated as paragraphs come and go, without the rest of the text. As the
vectors of different paragraphs are independent, the angle between two sums also tells how much the texts have in common.

All of it is built-in Spark functions. A 64-bit number holds three places of the vector, each with a spare bit
above it that takes the carry of a sum and is then cleared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits of a place of the vector, without the spare one.
BITS = 20
#: Hash functions; each fills 63 places.
HASHES = 3
#: Paragraphs end at line breaks. Sentences count as paragraphs of their own, so that an edit changes little of a long one.
_BREAK = r"\n|(?<=[.!?])\x20"

_WIDTH = BITS + 1
_ONE = sum(1 << _WIDTH * k for k in range(3))
_FULL = _ONE * ((1 << BITS) - 1)
_SPARE = _ONE << BITS


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas within ``use`` refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))



def multiset_hash(parts: Column) -> Column:
    """Fingerprint of an array of strings: their number, then the sum of their vectors, as an array of 64-bit numbers."""
    def summed(hashes: Column) -> Column:
        def place(bit: Column) -> Column:
            def add(sum_: Column, h: Column) -> Column:
                ones = F.call_function("shiftrightunsigned", h, bit).bitwiseAND(F.lit(_ONE))
                return (sum_ + ones).bitwiseAND(F.lit(_FULL))

            return F.aggregate(hashes, F.lit(0).cast("long"), add)

        return F.transform(F.sequence(F.lit(0), F.lit(BITS)), place)

    def vector(found: Column) -> Column:
        def hashed(seed: int) -> Column:
            return F.transform(found, lambda part: F.xxhash64(F.lit(seed), part))

        number = F.size(found).cast("long").bitwiseAND(F.lit((1 << BITS) - 1))
        return F.concat(F.array(number), *(_bound(hashed(seed), summed) for seed in range(HASHES)))

    return _bound(parts, vector)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text's paragraphs. Equal texts have equal ones; NULL counts as empty text, which is one empty paragraph."""
    return multiset_hash(F.split(F.coalesce(text.cast("string"), F.lit("")), _BREAK, -1))


def with_parts(print_: Column, added: Column) -> Column:
    """The fingerprint after the parts of another one are inserted."""
    return F.zip_with(print_, added, lambda a, b: (a + b).bitwiseAND(F.lit(_FULL)))


def without_parts(print_: Column, removed: Column) -> Column:
    """The fingerprint after the parts of another one are deleted."""
    return F.zip_with(print_, removed, lambda a, b: (a + F.lit(_SPARE) - b).bitwiseAND(F.lit(_FULL)))


def _centred(print_: Column) -> Column:
    """The vector with -1 instead of 0 for each paragraph, so that unrelated ones cancel out."""
    half, mask = 1 << BITS - 1, (1 << BITS) - 1
    number = F.get(print_, F.lit(0))

    def places(x: Column) -> Column:
        ones = [F.shiftright(x, _WIDTH * k).bitwiseAND(F.lit(mask)) for k in range(3)]
        return F.array(*((2 * n - number + half).bitwiseAND(F.lit(mask)) - half for n in ones))

    return F.flatten(F.transform(F.slice(print_, 2, HASHES * _WIDTH), places))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprinted texts have in common, from 0 to 1: the estimated cosine between their counts of paragraphs.

    The standard error is about 0.07. Equal fingerprints give exactly 1.
    """
    def cosine(pair: Column) -> Column:
        def product(x: str, y: str) -> Column:
            return F.aggregate(F.zip_with(pair[x], pair[y], lambda p, q: (p * q).cast("double")), F.lit(0.0), lambda s, v: s + v)

        sizes = F.sqrt(product("a", "a") * product("b", "b"))
        return F.when(sizes > 0, F.least(F.greatest(product("a", "b") / sizes, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)

    return F.when(a == b, 1.0).otherwise(_bound(F.struct(_centred(a).alias("a"), _centred(b).alias("b")), cosine))


def as_text(print_: Column) -> Column:
    """The fingerprint as a string of hexadecimal numbers."""
    return F.array_join(F.transform(print_, lambda x: F.lower(F.hex(x))), ".")
