"""Exact decimal rounding of integer ratios.

Means and percentages are ratios of integer sums and counts. They are rounded
half away from zero on the exact fraction, never on a double: 23 present of 40
records is 57.5 percent and rounds to 58, while ``round(23 / 40 * 100)`` on
doubles can give 57. A zero denominator yields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_ratio(n: str, d: str, places: int) -> str:
    """The rounding as one SQL expression over two integer-valued SQL operands."""
    scale = 10 ** places
    x = f"(abs(CAST({n} AS BIGINT)) * {2 * scale} + abs(CAST({d} AS BIGINT)))"
    y = f"(abs(CAST({d} AS BIGINT)) * 2)"
    q = f"CAST(({x} - pmod({x}, {y})) / {y} AS BIGINT)"
    signed = f"CAST({q} * signum(CAST({n} AS BIGINT)) * signum(CAST({d} AS BIGINT)) AS BIGINT)"
    body = signed if places == 0 else f"CAST({signed} / {float(scale)} AS DOUBLE)"
    return f"CASE WHEN CAST({d} AS BIGINT) = 0 THEN NULL ELSE {body} END"


def round_ratio(numerator, denominator, places: int = 0) -> Column:
    """``numerator / denominator`` rounded half away from zero.

    Returns a long at 0 places and a double with ``places`` decimals otherwise.
    Both inputs are integer-valued columns (names or Columns); the
    denominator may be 0 or NULL, which gives NULL.
    """
    if isinstance(numerator, str) and isinstance(denominator, str):
        return F.expr(_sql_ratio(f"`{numerator}`", f"`{denominator}`", places))
    n = _col(numerator).cast("long")
    d = F.nullif(_col(denominator).cast("long"), F.lit(0))
    scale = 10 ** places
    # Work on |n| and the sign of n/d so that negative sums round away from zero too.
    sign = F.signum(n) * F.signum(d)
    an, ad = F.abs(n), F.abs(d)
    x = an * (2 * scale) + ad
    y = ad * 2
    q = ((x - F.pmod(x, y)) / y).cast("long")  # exact floor: x - pmod(x, y) is a multiple of y
    signed = (q * sign).cast("long")
    if places == 0:
        return signed
    return (signed / F.lit(float(scale))).cast("double")


def mean_rounded(total, count, places: int = 0) -> Column:
    """Rounded mean from an integer sum and a row count (NULL when count is 0)."""
    return round_ratio(total, count, places)


def percent_rounded(part, whole, places: int = 0) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    if isinstance(part, str) and isinstance(whole, str):
        return F.expr(_sql_ratio(f"(CAST(`{part}` AS BIGINT) * 100)", f"`{whole}`", places))
    return round_ratio(_col(part).cast("long") * 100, whole, places)
