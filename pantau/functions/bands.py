"""The five band scales used by the reports.

They differ in thresholds, labels and NULL handling and must not be merged.
Bands on a *rounded* mean take the rounded long; bands on an *unrounded* mean
compare exact integer sums (``sum >= t * count``) so no float error creeps in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of each scale, top band first.
ASPECT_BANDS = ("Baik", "Cukup", "Perlu Latihan")  # per-aspect mean of a student, NULL shows '-'
CLASS_BANDS = ("Baik", "Cukup", "Perlu Perhatian")  # class mean, unrounded
CHILD_BANDS = ("Berkembang", "Cukup Berkembang", "Perlu Intervensi")  # child mean on the guardian page
SCHOOL_BANDS = ("berkembang_baik", "cukup_berkembang", "perlu_intervensi")  # school status distribution
TEACHER_BANDS = ("Baik", "Cukup", "Perlu Perhatian")  # teacher input ratio, unrounded


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aspect_band(rounded_mean) -> Column:
    if isinstance(rounded_mean, str):
        m = f"`{rounded_mean}`"
        return F.expr(f"CASE WHEN {m} IS NULL THEN '-' WHEN {m} >= 80 THEN '{ASPECT_BANDS[0]}' "
                      f"WHEN {m} >= 60 THEN '{ASPECT_BANDS[1]}' ELSE '{ASPECT_BANDS[2]}' END")
    m = _col(rounded_mean)
    return (F.when(m.isNull(), F.lit("-")).when(m >= 80, ASPECT_BANDS[0])
            .when(m >= 60, ASPECT_BANDS[1]).otherwise(ASPECT_BANDS[2]))


def child_band(rounded_mean) -> Column:
    m = _col(rounded_mean)
    return F.when(m >= 75, CHILD_BANDS[0]).when(m >= 60, CHILD_BANDS[1]).otherwise(CHILD_BANDS[2])


def school_band(rounded_mean) -> Column:
    m = _col(rounded_mean)
    return F.when(m >= 75, SCHOOL_BANDS[0]).when(m >= 60, SCHOOL_BANDS[1]).otherwise(SCHOOL_BANDS[2])


def class_band_exact(total, count) -> Column:
    """Class band of the unrounded mean ``total / count``; NULL or empty is the bottom band."""
    s, n = _col(total), _col(count)
    ok = n.isNotNull() & (n > 0) & s.isNotNull()
    return (F.when(ok & (s >= n * 75), CLASS_BANDS[0]).when(ok & (s >= n * 60), CLASS_BANDS[1])
            .otherwise(CLASS_BANDS[2]))


def teacher_band_exact(entries, quota) -> Column:
    """Teacher band of the unrounded ratio ``entries / quota`` (>= 0.9, >= 0.6)."""
    e, q = _col(entries), _col(quota)
    ok = q.isNotNull() & (q > 0) & e.isNotNull()
    return (F.when(ok & (e * 10 >= q * 9), TEACHER_BANDS[0]).when(ok & (e * 10 >= q * 6), TEACHER_BANDS[1])
            .otherwise(TEACHER_BANDS[2]))
