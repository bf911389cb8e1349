"""Text helpers: status spelling, empty-as-NULL and sorted name lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantau.sources.schemas import ROLES, STATUSES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_status(status) -> Column:
    """Attendance status trimmed and matched ignoring case, in its stored spelling.

    Returns NULL for a value outside Hadir, Sakit, Izin, Alpha.
    """
    s = F.lower(F.trim(_col(status)))
    out = F.lit(None).cast("string")
    expr = None
    for value in STATUSES:
        expr = (F.when(s == value.lower(), F.lit(value)) if expr is None
                else expr.when(s == value.lower(), F.lit(value)))
    return expr.otherwise(out)


def blank_to_null(c) -> Column:
    """NULL for NULL or the empty string; spaces are kept as text."""
    col = _col(c)
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def is_blank(c) -> Column:
    col = _col(c)
    return col.isNull() | (col == "")


def role_rank(role) -> Column:
    """Position of a role in its declared order (admin, kepsek, guru, wali)."""
    return F.array_position(F.array(*[F.lit(r) for r in ROLES]), _col(role))


def joined_sorted_distinct(values: Column, sep: str = ", ") -> Column:
    """Aggregate: distinct non-NULL strings in binary order joined by ``sep``; NULL if none."""
    arr = F.array_sort(F.collect_set(values))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def leading_int(text) -> Column:
    """Integer from the leading digits of a text (``'12abc'`` is 12); NULL without digits."""
    digits = F.regexp_extract(F.trim(_col(text)), r"^[+-]?\d+", 0)
    return F.when(digits != "", digits.try_cast("long"))
