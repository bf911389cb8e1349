"""Typed scans of the school tables and the bundle the jobs share.

Every table is one Parquet dataset named after the table (``<folder>/<name>.parquet``,
a file or a directory of files). The declared schema is checked against the
file footer before any job runs, so a renamed or retyped column fails fast
instead of being silently coerced. Scans stay lazy: Catalyst prunes columns
and pushes filters into each scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from pantau.sources.schemas import FACT_DAY_COLUMN, OFFICE_TABLES, SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A table file whose columns or types differ from the declared schema."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Fail unless ``df`` has exactly the declared columns and types of ``name``."""
    want = [(f.name, f.dataType.simpleString()) for f in SCHEMAS[name].fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if want != got:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(f"{name}: schema differs; missing {missing}, unexpected {extra}")
    return df


# Scans already checked in this process, keyed by session, path and the files' modification time.
_CHECKED: dict[tuple[str, str, int], DataFrame] = {}


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(p).getModificationTime())


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    return _exists(spark, table_path(folder, name))


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The checked scan of one table, with the ``month`` partition column when stored by month.

    The file footer's schema must equal the declared one (a fact table may
    add the partition column ``month``). One check per table and file
    version is done per process; later calls reuse the checked scan.
    """
    path = table_path(folder, name)
    key = (spark.sparkContext.applicationId, os.path.abspath(path) if "://" not in path else path,
           _modified(spark, path))
    if key not in _CHECKED:
        found = spark.read.parquet(path)
        body = found.drop("month") if name in FACT_DAY_COLUMN and found.columns[-1:] == ["month"] else found
        check_schema(name, body)
        _CHECKED[key] = found
    return _CHECKED[key]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table in its declared schema after checking the files agree with it."""
    return scan_table(spark, folder, name).select(*SCHEMAS[name].fieldNames())


def read_partitioned_fact(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """A fact table stored partitioned by month, with its ``month`` column; None when not so stored."""
    found = scan_table(spark, folder, name)
    if found.columns[-1:] != ["month"]:
        return None
    return found.select(*SCHEMAS[name].fieldNames(), "month")


class Tables:
    """The school tables of one snapshot, read lazily and checked on first use.

    ``Tables`` is passed to every job. Derived frames that several jobs share
    (current scores, current attendance) are built once per bundle so that a
    composite job such as the dashboards plans them from one snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}
        # Tables that were handed in; they stand for the folder's, also where its partitions could be pruned.
        self._given = frozenset(frames or ())
        for name, df in (frames or {}).items():
            self._frames[name] = check_schema(name, df) if name in SCHEMAS else df

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None or (name in OFFICE_TABLES
                                       and not _exists(self.spark, table_path(self.folder, name))):
                if name in SCHEMAS:
                    self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
                else:
                    raise KeyError(name)
            else:
                self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def fact(self, name: str, period=None) -> DataFrame:
        """Rows of a fact table within ``period`` (a :class:`pantau.functions.periods.Period`).

        When the table is stored partitioned by month, the period also becomes
        a predicate on the partition column, so whole months are pruned.
        """
        df = self.table(name)
        if period is None:
            return df
        if self.folder is not None and name in FACT_DAY_COLUMN and name not in self._given:
            key = f"_partitioned:{name}"
            if key not in self._derived:
                self._derived[key] = read_partitioned_fact(self.spark, self.folder, name)
            parted = self._derived[key]
            if parted is not None:
                return (parted.where(period.month_predicate()).where(period.day_predicate(FACT_DAY_COLUMN[name]))
                        .select(*SCHEMAS[name].fieldNames()))
        return df.where(period.day_predicate(FACT_DAY_COLUMN[name]))

    def derived(self, key: str, build) -> DataFrame:
        """Memoise a frame derived from these tables under ``key``."""
        if key not in self._derived:
            self._derived[key] = build(self)
        return self._derived[key]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped, e.g. after a bulk change."""
        merged = {n: self._frames[n] for n in self._given}
        merged.update(frames)
        out = Tables(self.spark, self.folder, merged)
        return out

    @property
    def names(self) -> Iterable[str]:
        return TABLE_NAMES


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the school tables stored under ``folder``."""
    return Tables(spark, folder)


def upgrade_layout(df: DataFrame, name: str) -> DataFrame:
    """Bring a table in an older layout to the declared one.

    Columns the declared schema has and the frame lacks are added as NULL;
    columns are put in declared order and cast to their declared types. Plans
    fold the legacy targets into the new ones before the legacy columns go.
    """
    if name == "plans":
        from pantau.plans.learning_plans import upgraded

        df = upgraded(df)
    from pyspark.sql import functions as F

    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    if name == "plans":
        cols = [c for c, f in zip(cols, SCHEMAS[name].fields) if f.name not in ("target_social", "target_behavior")]
    return df.select(*cols)
