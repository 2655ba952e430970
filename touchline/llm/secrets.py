"""Secrets in texts: assigned passwords and tokens, access keys, hexadecimal keys, and other strings of high entropy.

All of it is built-in Spark functions. Spark has no function for the places of matches, so they
follow from the lengths of the matches and of the text between them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAMES = "(?i:password|passwd|secret|token|api_?key)"
_ASSIGN = _NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Patterns by kind, in the order in which kinds are listed. Only assignments can match and still fail: their value needs 12 characters.
KINDS = (("assign", _ASSIGN), ("access", "AKIA[A-Z0-9]{14,}"), ("hex", "[0-9a-f]{16,}"))
#: Characters in an entropy window.
WINDOW = 20
#: Strings that may be keys, by class of characters, and the bits a character from which a window counts as random.
CLASSES = ((r"(?<![0-9A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{20,}", 3.2), (r"(?<![\w+/-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}", 3.9))
#: Strings that look random and are not secret: identifiers in groups, alphabets and counted digits.
ALLOWED = ("^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", "(?i)0123456789", "(?i)abcdefghij")


def _spans(text: Column, pattern: str, kind: int, passes=None) -> Column:
    """``(start, kind, end)`` of all matches, leftmost first and not overlapping, in characters; few texts have any."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"))

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["hit"].alias("hit"))
        more = F.when(x["hit"].isNull(), s["spans"]).otherwise(F.concat(s["spans"], F.array(span)))
        return F.struct(end.alias("at"), more.alias("spans"))

    none = F.lit([]).cast("array<struct<start:int,kind:int,end:int,hit:string>>")
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(pattern), F.filter(spans, passes) if passes else spans).otherwise(none)


def _entropy(string: Column, window: int) -> Column:
    """Largest Shannon entropy, in bits a character, of any ``window`` (below 128) consecutive ASCII characters.

    The counts of all characters and the sum of n log n over them are kept while the window
    moves: each step changes only the count of the character that enters and of the one that leaves.
    Eight counts share a number, one a byte.
    """
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def largest(codes: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.get(codes, i - window)  # none leaves while the window fills

            def count(code: Column) -> Column:
                return F.call_function("shiftright", F.get(s["counts"], F.floor(code / 8).cast("int")), code % 8 * 8).bitwiseAND(F.lit(127))

            def one(code: Column, place: Column) -> Column:
                return F.when(F.floor(code / 8) == place, F.call_function("shiftleft", F.lit(1).cast("long"), code % 8 * 8)).otherwise(F.lit(0).cast("long"))

            entered = count(new)
            left = count(old) + F.when(new == old, 1).otherwise(0)
            total = s["sum"] + weight(entered + 1) - weight(entered) + F.coalesce(weight(left - 1) - weight(left), F.lit(0.0))
            counts = F.transform(s["counts"], lambda n, place: n + one(new, place) - one(old, place))
            least = F.when(i >= window - 1, F.least(s["least"], total)).otherwise(s["least"])
            return F.struct(total.alias("sum"), least.alias("least"), counts.alias("counts"))

        start = F.struct(F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"), F.array_repeat(F.lit(0).cast("long"), 16).alias("counts"))
        return F.lit(math.log2(window)) - F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step)["least"] / window

    # the array has one element, so that the codes are computed once and not at each step
    codes = F.transform(F.filter(F.split(string, ""), lambda c: c != ""), lambda c: F.ascii(c))
    return F.get(F.transform(F.array(codes), largest), F.lit(0))


def _random(allowed: Sequence[str], window: int, bits: float) -> Callable[[Column], Column]:
    """Whether a found string has a window of at least ``bits`` of entropy a character and matches no pattern of ``allowed``."""
    def passes(s: Column) -> Column:
        plain = F.lit(False)
        for harmless in allowed:
            plain = plain | s["hit"].rlike(harmless)
        return ~plain & (_entropy(s["hit"], window) >= bits)

    return passes


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, window: int = WINDOW) -> DataFrame:
    """``(doc_id, secrets)``, one row per row of ``docs``: an array of ``(start, kind, end)`` by start.

    Places count characters from 0 and ``end`` is the one after the last. ``kind`` numbers the patterns of
    ``KINDS`` from 0, and the next number is a string of high entropy, which is left out
    if it matches a pattern of ``allowed``. NULL counts as empty text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def long_value(s: Column) -> Column:
        return F.length(F.regexp_extract(s["hit"], _ASSIGN, 1)) >= 12

    parts = [_spans(text, pattern, k, long_value if name == "assign" else None) for k, (name, pattern) in enumerate(KINDS)]
    parts += [_spans(text, pattern, len(KINDS), _random(allowed, window, bits)) for pattern, bits in CLASSES]
    places = F.transform(F.concat(*parts), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return docs.select(F.col("doc_id"), F.array_sort(F.array_distinct(places)).alias("secrets"))
