"""Expressions over invoice lines.

All money stays in exact decimals. A line amount is quantity (int) times
price_numeric (decimal(12,3)), which Spark types as decimal(23,3); sums of it
are exact, and rounding is HALF_UP on decimals, i.e. half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used for exact intermediate sums: wide enough for any realistic total.
SUM_TYPE = "decimal(25,3)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_sale() -> Column:
    """A valid sale has a customer and a positive quantity; price and prefix do not matter."""
    return F.col("customer_id").isNotNull() & (F.col("quantity") > 0)


def is_cancellation() -> Column:
    """A cancellation invoice starts with an upper-case C."""
    return F.col("invoice").startswith("C")


def amount() -> Column:
    """Exact line amount: quantity times unit price (NULL if the price is NULL)."""
    return F.col("quantity") * F.col("price_numeric")


def money(c: str | Column, digits: int = 2) -> Column:
    """Round a decimal half away from zero and type it as decimal(18, digits)."""
    return F.round(_col(c), digits).cast(f"decimal(18,{digits})")


def unrounded_money(c: str | Column) -> Column:
    """Narrow an exact sum to a fixed decimal type before it is divided again."""
    return _col(c).cast(SUM_TYPE)


def rounded_ratio(
    num: str | Column,
    den: str | Column,
    digits: int = 2,
    scale_by: int = 1,
) -> Column:
    """scale_by × num / den rounded half away from zero to `digits` places.

    NULL when either side is NULL or the denominator is 0. Both sides are cast
    to decimal(24,3) first, so the quotient keeps 14 decimal places and the
    final rounding sees the exact digits (no double rounding at 2 decimals).
    """
    n = _col(num).cast("decimal(24,3)")
    if scale_by != 1:
        n = (n * F.lit(scale_by)).cast("decimal(24,3)")
    d = _col(den).cast("decimal(24,3)")
    return F.round(F.try_divide(n, F.nullif(d, F.lit(0))), digits).cast(
        f"decimal(18,{digits})"
    )


def exact_ratio(num: str | Column, den: str | Column, digits: int) -> Column:
    """Ratio of two whole numbers, rounded half away from zero with whole-number division alone.

    For denominators so large that `rounded_ratio`'s 14 places can't tell a tie from a near miss.
    Both are non-negative; NULL when the denominator is 0.
    """
    den = F.nullif(_col(den).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    doubled = (_col(num).cast("decimal(38,0)") * F.lit(2 * 10**digits) + den).cast("decimal(38,0)")
    whole = doubled - doubled % (den * 2)
    return (F.try_divide(whole, den * 2).cast("decimal(28,0)") * F.lit(Decimal(1).scaleb(-digits))).cast(f"decimal(18,{digits})")


def date_of(c: str | Column = "invoice_timestamp") -> Column:
    """Calendar date of a timestamp without time zone."""
    return _col(c).cast("date")


def month_key(c: str | Column = "invoice_timestamp") -> Column:
    """'YYYY-MM' text of a timestamp, built from its date so no session time zone applies."""
    return F.substring(_col(c).cast("date").cast("string"), 1, 7)


def month_index(c: str | Column = "invoice_timestamp") -> Column:
    """12 × year + month: differences count calendar month boundaries."""
    d = _col(c).cast("date")
    return F.year(d) * 12 + F.month(d)


_EPOCH = "1970-01-01 00:00:00"


def as_instant(c: str | Column) -> Column:
    """A wall-clock timestamp (no time zone) read as the UTC instant with the same digits.

    Event-time watermarks need instants; this mapping is exact and ignores the session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(c))
    return F.timestamp_micros(micros)


def as_wall_clock(c: str | Column) -> Column:
    """The inverse of :func:`as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.lit(_EPOCH).cast("timestamp_ntz"))
