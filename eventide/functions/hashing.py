"""The one-hash visitor bitmap offset.

For a user id written in decimal, ``h`` starts at 0 and for each character
``c`` becomes ``h * 61 + code(c)`` in 32-bit two's-complement arithmetic; the
offset is ``h AND (2^bits - 1)``. Only the low ``bits`` bits survive the
mask, and they do not depend on the higher bits, so the whole computation can
run modulo ``2^bits``. Expanding the recurrence gives a closed form over the
digits, with ``n`` the digit count::

    h = sign * 61^n + 48 * (61^n - 1) / 60 + sum_k digit_k * 61^k   (mod 2^bits)

(``sign`` is the code of ``-`` for negative ids, else 0; ``digit_k`` is the
k-th digit from the right). It is plain long arithmetic, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIGITS = 19  # a signed 64-bit integer has at most 19 decimal digits


def offset_of_text(text: str, multiplier: int = 61, bits: int = 29) -> int:
    """The offset of one string, by the character recurrence (for tests and docs)."""
    h = 0
    for ch in text:
        h = (h * multiplier + ord(ch)) & 0xFFFFFFFF
    return h & ((1 << bits) - 1)


def bitmap_offset_sql(user_id: str, multiplier: int = 61, bits: int = 29) -> str:
    """SQL text of the bitmap offset of a long column's decimal text."""
    mod = 1 << bits
    u = f"CAST({user_id} AS BIGINT)"
    powers = [pow(multiplier, k, mod) for k in range(MAX_DIGITS + 1)]
    # ``div`` truncates toward zero and ``%`` keeps the dividend's sign, so the
    # absolute value of each remainder is the digit, also for Long.MinValue.
    digits = " + ".join(f"abs(({u} div {10 ** k}) % 10) * {powers[k]}" for k in range(MAX_DIGITS))
    # 48 * (61^n - 1) / 60 and 61^n modulo 2^bits, looked up by digit count n.
    leads = ", ".join(str((48 * sum(powers[:n])) % mod) for n in range(1, MAX_DIGITS + 1))
    power_n = ", ".join(f"{powers[n]}L" for n in range(1, MAX_DIGITS + 1))
    n_digits = f"(length(CAST({u} AS STRING)) - IF({u} < 0, 1, 0))"
    sign = f"IF({u} < 0, {ord('-')} * element_at(array({power_n}), {n_digits}), 0)"
    lead = f"element_at(array({leads}), {n_digits})"
    return f"pmod({sign} + {lead} + {digits}, {mod})"


def bitmap_offset(user_id: str, multiplier: int = 61, bits: int = 29) -> Column:
    """Bitmap offset of the long column ``user_id`` (by name), as a long column."""
    return F.expr(bitmap_offset_sql(user_id, multiplier, bits)).cast("long")
