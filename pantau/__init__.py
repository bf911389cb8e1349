"""pantau: student-monitoring analytics on Apache Spark.

Reads the school tables (students, classes, teachers, guardians, daily
attendance and development scores, learning plans, messages, announcements
and the activity log) and computes recaps, trends, at-risk lists, teacher
activity, plan attainment, message feeds and role dashboards as DataFrames.
Bulk changes are applied as keyed merges with rejects, and repeated-absence
alerts run in batch or with Structured Streaming.
"""

from pantau.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
