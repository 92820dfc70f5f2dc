"""Column expressions for the bucketing hashes, all built from Spark SQL built-ins.

The string hashes work on the character codes of a value's decimal text and
on signed 32-bit integer state.  State is held in a BIGINT column and wrapped
back to 32 bits with :func:`wrap32` after every step that can leave that
range, so the expressions stay valid under ANSI arithmetic and run inside the
JVM (no Python UDF).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Multipliers and offsets of the Murmur-like character mix (bucketing method 3),
# as signed 32-bit integers, in the order the mix applies them.
MURMUR_C1 = -862048943
MURMUR_C2 = 461845907
MURMUR_ROUND_ADD = -430675100
MURMUR_FMIX1 = -2048144789
MURMUR_FMIX2 = -1028477387


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once and use it several times inside ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def wrap32(x: Column) -> Column:
    """Wrap a BIGINT to the signed 32-bit value with the same low 32 bits."""
    return F.shiftright(F.shiftleft(x, 32), 32)


def char_codes(text: ColumnOrName) -> Column:
    """Array of the character codes of a string, first character first.

    Only used on the decimal text of integers, which is ASCII.
    """
    t = _col(text)
    return F.when(F.length(t) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.ascii(F.substring(t, i, 1)).cast("bigint"))
    )


def decimal_text(value: ColumnOrName) -> Column:
    """Plain decimal text of an integer column (a negative keeps its '-')."""
    return _col(value).cast("bigint").cast("string")


def fold_decimal_mod(digits: ColumnOrName, modulus: int) -> Column:
    """Remainder of a non-negative decimal digit string of any length.

    Folds one digit at a time, ``h = (10 * h + d) % modulus``, so keys far
    beyond 38 digits stay exact.  Safe in BIGINT for moduli below 9e17.
    """
    d = _col(digits)
    digit_values = F.transform(F.sequence(F.lit(1), F.length(d)), lambda i: F.substring(d, i, 1).cast("bigint"))
    return F.aggregate(
        digit_values,
        F.lit(0).cast("bigint"),
        lambda acc, x: (acc * 10 + x) % F.lit(modulus).cast("bigint"),
    )


def rotate_xor_hash(text: ColumnOrName) -> Column:
    """Shift-and-xor string hash: ``h = W(h << 5) ^ (h >> 27) ^ c`` over the codes."""
    return F.aggregate(
        char_codes(text),
        F.lit(0).cast("bigint"),
        lambda h, c: wrap32(F.shiftleft(h, 5)).bitwiseXOR(F.shiftright(h, 27)).bitwiseXOR(c),
    )


def byte_sum(text: ColumnOrName) -> Column:
    """Sum of the character codes of a string."""
    return F.aggregate(char_codes(text), F.lit(0).cast("bigint"), lambda acc, c: acc + c)


def murmur_variant_hash(text: ColumnOrName, seed: int) -> Column:
    """Murmur-like mix that takes one character code per round, seeded with ``seed``.

    This is not MurmurHash3: each round folds the current state into the
    rotated key and all shifts extend the sign.
    """
    t = _col(text)

    def round_(h: Column, c: Column) -> Column:
        k1 = wrap32(c * MURMUR_C1)
        return let(
            k1,
            lambda k: let(
                h.bitwiseXOR(wrap32((wrap32(F.shiftleft(k, 15)).bitwiseOR(F.shiftright(h, 17))) * MURMUR_C2)),
                lambda g: wrap32((wrap32(F.shiftleft(g, 13)).bitwiseOR(F.shiftright(g, 19))) * 5 + MURMUR_ROUND_ADD),
            ),
        )

    def finish(h: Column) -> Column:
        return let(
            h.bitwiseXOR(F.length(t).cast("bigint")),
            lambda h1: let(
                wrap32(h1.bitwiseXOR(F.shiftright(h1, 16)) * MURMUR_FMIX1),
                lambda h2: let(
                    wrap32(h2.bitwiseXOR(F.shiftright(h2, 13)) * MURMUR_FMIX2),
                    lambda h3: h3.bitwiseXOR(F.shiftright(h3, 16)),
                ),
            ),
        )

    return F.aggregate(char_codes(t), F.lit(seed).cast("bigint"), round_, finish)


def poly31_hash(text: ColumnOrName) -> Column:
    """Base-31 polynomial string hash followed by bit spreading."""

    def spread(h: Column) -> Column:
        return let(
            h.bitwiseXOR(F.shiftright(h, 20)).bitwiseXOR(F.shiftright(h, 12)),
            lambda g: g.bitwiseXOR(F.shiftright(g, 7)).bitwiseXOR(F.shiftright(g, 4)),
        )

    return F.aggregate(
        char_codes(text),
        F.lit(0).cast("bigint"),
        lambda h, c: wrap32(h * 31 + c),
        spread,
    )


def md5_prefix_int(text: ColumnOrName, hex_digits: int = 15) -> Column:
    """The first ``hex_digits`` hex digits of the MD5 of the UTF-8 text, as a BIGINT."""
    if not 1 <= hex_digits <= 15:
        raise ValueError("hex_digits must be between 1 and 15 to fit a BIGINT")
    return F.conv(F.substring(F.md5(_col(text)), 1, hex_digits), 16, 10).cast("bigint")


def smallest_prime_at_least(n: int) -> int:
    """Smallest prime >= n; 1 for n <= 1 (the banding modulus of a 1x1 shape)."""
    if n <= 1:
        return 1
    candidate = n
    while True:
        if candidate >= 2 and all(candidate % d for d in range(2, int(candidate**0.5) + 1)):
            return candidate
        candidate += 1
