"""Seeded, partition-independent random draws as Column expressions.

A draw is ``xxhash64(seed, tag, key...)``: it depends only on the seed, a tag
naming what is drawn and the row's own key, never on partitioning, task order
or retries, so a recomputed partition yields the same values.  Spark's
``rand()`` and ``uuid()`` are avoided because their values depend on the
partition layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = "0123456789"


def draw(seed: int, tag: str, *keys: Column) -> Column:
    """A 64-bit hash of (seed, tag, keys)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *keys)


def uniform_int(seed: int, tag: str, lo: int, hi: int, *keys: Column) -> Column:
    """An integer uniform on ``lo..hi`` inclusive."""
    return F.pmod(draw(seed, tag, *keys), F.lit(hi - lo + 1)) + F.lit(lo)


def uniform_unit(seed: int, tag: str, *keys: Column) -> Column:
    """A double uniform on [0, 1), from 53 bits of the hash."""
    bits = F.shiftrightunsigned(draw(seed, tag, *keys), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def bernoulli(seed: int, tag: str, p: float, *keys: Column) -> Column:
    return uniform_unit(seed, tag, *keys) < F.lit(p)


def pick(seed: int, tag: str, values: Sequence, *keys: Column) -> Column:
    """One of ``values``, each equally likely."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(draw(seed, tag, *keys), F.lit(len(values))) + 1).cast("int"))


def digit_string(seed: int, tag: str, length: int, *keys: Column) -> Column:
    """``length`` seeded decimal digits as text."""
    parts = [uniform_int(seed, f"{tag}#{i}", 0, 9, *keys).cast("string") for i in range(length)]
    return F.concat(*parts)


def hex64(seed: int, tag: str, *keys: Column) -> Column:
    """16 lower-case hex digits from one draw."""
    return F.lower(F.lpad(F.hex(draw(seed, tag, *keys)), 16, "0"))


def uuid4_text(seed: int, tag: str, *keys: Column) -> Column:
    """Canonical version-4 UUID text, 36 characters, lower-case hex."""
    h = F.concat(hex64(seed, f"{tag}#hi", *keys), hex64(seed, f"{tag}#lo", *keys))
    variant = pick(seed, f"{tag}#variant", ["8", "9", "a", "b"], *keys)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"), variant,
        F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def fill_mask(mask: str, seed: int, tag: str, *keys: Column,
              letters: str = LETTERS) -> Column:
    """Fill a character mask: ``?`` becomes a letter, ``#`` a digit.

    Any other mask character is kept, so the value matches the mask in length
    and kind.  The mask is a plain string known when the plan is built.
    """
    parts = []
    for i, ch in enumerate(mask):
        if ch == "?":
            idx = F.pmod(draw(seed, f"{tag}#{i}", *keys), F.lit(len(letters))) + 1
            parts.append(F.substring(F.lit(letters), idx.cast("int"), 1))
        elif ch == "#":
            parts.append(uniform_int(seed, f"{tag}#{i}", 0, 9, *keys).cast("string"))
        else:
            parts.append(F.lit(ch))
    return F.concat(*parts) if parts else F.lit("")


def int_list(seed: int, tag: str, length: int, lo: int, hi: int, *keys: Column) -> Column:
    """An array of ``length`` integers uniform on ``lo..hi``; values may repeat.

    A ``transform`` over ``sequence(0, length - 1)``: measured about twice as
    fast as spelling out ``length`` hash expressions, whose generated code
    grows too large to compile well.
    """
    if length <= 0:
        return F.array().cast("array<bigint>")
    return F.transform(
        F.sequence(F.lit(0), F.lit(length - 1)),
        lambda i: F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(tag), *keys, i),
                         F.lit(hi - lo + 1)) + F.lit(lo),
    ).cast("array<bigint>")


def row_key(*cols: Column) -> Column:
    """A content key for rows that carry no id of their own.

    Identical rows get identical keys, so their draws agree; that is the only
    way draws can be partition-independent for rows with no identity.
    """
    return F.xxhash64(*cols)
