"""Schema-checked reads of the source roles.

``load_source`` reads a role from files (Parquet by default) or a catalog
table, checks every declared column exists with a type that converts to the
declared one without loss, and returns exactly the declared columns. Only
the file footers are inspected before the plan is built, so the check costs
no data scan, and the final ``select`` lets column pruning reach the reader.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costgrid.schemas import OPTIONAL_DDL, ROLES, schema_of


class SchemaMismatchError(ValueError):
    """A source lacks a declared column or stores one in an unconvertible type."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _lossless(src: T.DataType, dst: T.DataType) -> bool:
    """True when every value of ``src`` converts to ``dst`` without loss."""
    if src == dst or isinstance(src, T.NullType):
        return True
    s, d = type(src), type(dst)
    if s in _INTEGRAL_RANK and d in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[s] <= _INTEGRAL_RANK[d]
    if isinstance(dst, T.DecimalType):
        whole = dst.precision - dst.scale
        if isinstance(src, T.DecimalType):
            return src.scale <= dst.scale and src.precision - src.scale <= whole
        return s in _INTEGRAL_DIGITS and _INTEGRAL_DIGITS[s] <= whole
    if isinstance(dst, T.DoubleType):
        return s in (T.FloatType, T.ByteType, T.ShortType, T.IntegerType)
    if isinstance(dst, T.StringType):
        return isinstance(src, T.StringType)
    if isinstance(dst, T.TimestampNTZType):
        return isinstance(src, (T.TimestampNTZType, T.DateType, T.TimestampType))
    return s is d


def check_schema(stored: T.StructType, declared: T.StructType, what: str = "source") -> list[str]:
    """Map each declared column to its stored name; raise on missing or lossy columns."""
    by_name = {f.name: f for f in stored.fields}
    by_lower: dict[str, list[T.StructField]] = {}
    for f in stored.fields:
        by_lower.setdefault(f.name.lower(), []).append(f)
    problems, names = [], []
    for want in declared.fields:
        found = by_name.get(want.name)
        if found is None and len(by_lower.get(want.name.lower(), [])) == 1:
            found = by_lower[want.name.lower()][0]
        if found is None:
            problems.append(f"missing column {want.name} {want.dataType.simpleString()}")
        elif not _lossless(found.dataType, want.dataType):
            problems.append(
                f"column {want.name} is {found.dataType.simpleString()}, "
                f"which does not convert to {want.dataType.simpleString()} without loss"
            )
        else:
            names.append(found.name)
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))
    return names


def _utc_wall_clock(ts: Column) -> Column:
    """A zoned timestamp as the local timestamp of its UTC wall clock.

    Exact and independent of the session time zone: the instant's
    microseconds since the epoch become the same microseconds after
    1970-01-01 00:00 local time.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def conformed_columns(stored: T.StructType, role: str) -> list[Column]:
    """Declared columns of ``role`` selected from a frame with schema ``stored``."""
    declared = schema_of(role)
    names = check_schema(stored, declared, role)
    by_name = {f.name: f for f in stored.fields}
    cols: list[Column] = []
    for name, field in zip(names, declared.fields):
        c = F.col(f"`{name}`")
        if isinstance(by_name[name].dataType, T.TimestampType) and isinstance(field.dataType, T.TimestampNTZType):
            c = _utc_wall_clock(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return cols


def conform(df: DataFrame, role: str) -> DataFrame:
    """Check ``df`` against the role's declared schema and select the declared columns."""
    return df.select(*conformed_columns(df.schema, role))


def is_table_name(location: str) -> bool:
    return "/" not in location and ":" not in location and not location.endswith(".parquet")


def load_source(spark: SparkSession, role: str, location, fmt: str = "parquet") -> DataFrame:
    """Read ``role`` from a path, a catalog table name or a DataFrame, in its declared schema."""
    if isinstance(location, DataFrame):
        raw = location
    elif is_table_name(location) and spark.catalog.tableExists(location):
        raw = spark.table(location)
    else:
        raw = spark.read.format(fmt).load(location)
    return conform(raw, role)


class Sources:
    """The nine source roles, each read lazily on first use.

    ``locations`` maps role names to a path, a catalog table name or a
    DataFrame. Reading a role only lists its files and parses footers; no
    data moves until an action runs. ``name`` tells bundles of DataFrames apart
    for jobs that keep results.
    """

    def __init__(self, spark: SparkSession, locations: Mapping[str, object], fmt: str = "parquet",
                 name: str | None = None):
        unknown = set(locations) - {*ROLES, *OPTIONAL_DDL}
        if unknown:
            raise ValueError(f"unknown source roles: {sorted(unknown)}")
        self.spark = spark
        self.fmt = fmt
        self.name = name
        self._locations = dict(locations)
        self._frames: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def from_directory(cls, spark: SparkSession, directory: str, fmt: str = "parquet") -> Sources:
        """Roles stored as ``<directory>/<role>.<fmt>``."""
        base = directory.rstrip("/")
        return cls(spark, {role: f"{base}/{role}.{fmt}" for role in (*ROLES, *OPTIONAL_DDL)}, fmt)

    def identity(self) -> str:
        """A stable text naming where every role comes from: the bundle's name, else its paths and tables."""
        if self.name:
            return self.name
        if any(isinstance(loc, DataFrame) for loc in self._locations.values()):
            raise ValueError("a bundle of DataFrames needs a name before a job can store results for it")
        return repr(sorted((role, str(loc)) for role, loc in self._locations.items()))

    def location(self, role: str):
        if role not in self._locations:
            raise KeyError(f"no location given for source role {role!r}")
        return self._locations[role]

    def get(self, role: str) -> DataFrame:
        if role not in self._frames:
            self._frames[role] = load_source(self.spark, role, self.location(role), self.fmt)
        return self._frames[role]

    def derived(self, key: str, build) -> DataFrame:
        """A DataFrame derived from these sources, built once and shared by every job
        that uses it. Only the lazy plan is kept; no data is cached."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def validate(self, roles=ROLES) -> None:
        """Check every role's schema now; raise before any job writes."""
        for role in roles:
            self.get(role)

    projects = property(lambda self: self.get("projects"))
    floors = property(lambda self: self.get("floors"))
    plan_budgets = property(lambda self: self.get("plan_budgets"))
    job_costs = property(lambda self: self.get("job_costs"))
    budgets = property(lambda self: self.get("budgets"))
    iterations = property(lambda self: self.get("iterations"))
    revisions = property(lambda self: self.get("revisions"))
    revision_details = property(lambda self: self.get("revision_details"))
    fx_rates = property(lambda self: self.get("fx_rates"))


def sources_for(spark: SparkSession, source) -> Sources:
    """Accept a ``Sources`` bundle or a directory path."""
    if isinstance(source, Sources):
        return source
    if isinstance(source, (str, os.PathLike)):
        return Sources.from_directory(spark, os.fspath(source))
    raise TypeError(f"expected Sources or a directory path, got {type(source).__name__}")


# Plain SQL (DuckDB): each role read in its declared columns.
LOAD_SQL = {
    role: "SELECT " + ", ".join(f.name for f in schema_of(role).fields) + f" FROM {role}"
    for role in ROLES
}
