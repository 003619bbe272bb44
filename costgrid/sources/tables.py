"""Tables that readers only ever see whole.

Both table kinds write data under a fresh folder and then record a small
commit marker; readers only look at committed folders. A job stopped part
way therefore leaves nothing visible, a rerun simply commits again, and no
existing file is ever overwritten or removed.

``SnapshotTable``: every commit replaces the visible contents as a whole
(report tables, quarantine tables, allocations).

``UpsertLog``: every commit adds keyed changes (upserts and deletes);
readers see the newest change per key (streaming totals, merged reports).
Commits are numbered, so replaying a numbered batch after a restart is a
no-op.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER_SCHEMA = "version STRING, seq BIGINT, path STRING, base BOOLEAN"


def new_version() -> str:
    """A time-ordered, unique version id."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _write_marker(spark: SparkSession, path: str, version: str, seq: int | None,
                  data_path: str, base: bool) -> None:
    # A writer stopped half way leaves a marker folder without a committed file. Readers see
    # nothing in it, and appending lets the retry complete it.
    marker = spark.createDataFrame([(version, seq, data_path, base)], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("append").json(path)


def _read_markers(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_MARKER_SCHEMA).json(f"{root}/_commits/*")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


class SnapshotTable:
    """A Parquet table replaced as a whole by each commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the new visible contents; return the version id."""
        version, data_path = self.stage(df)
        self.commit_staged(version, data_path)
        return version

    def stage(self, df: DataFrame, version: str | None = None) -> tuple[str, str]:
        """Write ``df`` as a version nobody sees yet; return (version, path)."""
        version = version or new_version()
        data_path = f"{self.root}/v={version}"
        df.write.mode("errorifexists").parquet(data_path)
        return version, data_path

    def commit_staged(self, version: str, data_path: str) -> None:
        """Make a staged version the visible contents."""
        _write_marker(self.spark, f"{self.root}/_commits/{version}", version, None, data_path, True)

    def current(self) -> tuple[str, str] | None:
        markers = _read_markers(self.spark, self.root)
        if markers is None:
            return None
        row = markers.agg(F.max(F.struct("version", "path")).alias("m")).first()
        if row is None or row.m is None:
            return None
        return row.m.version, row.m.path

    def exists(self) -> bool:
        return self.current() is not None

    def read(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(cur[1])


class UpsertLog:
    """A keyed table kept as numbered batches of upserts and deletes.

    ``schema`` lists the key and value columns. Each batch holds at most one
    change per key; the newest batch wins. Reading groups by key and keeps
    the newest change, an aggregation Spark pre-combines per partition, so
    a hot key never lands whole in one task.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.values = [f.name for f in schema.fields if f.name not in self.keys]

    def _markers(self) -> DataFrame | None:
        return _read_markers(self.spark, self.root)

    def has_batch(self, seq: int) -> bool:
        """Whether batch ``seq`` is committed; reads only that batch's marker."""
        try:
            marker = self.spark.read.schema(_MARKER_SCHEMA).json(f"{self.root}/_commits/{seq:020d}")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return False
            raise
        return marker.limit(1).count() > 0

    def last_seq(self) -> int | None:
        markers = self._markers()
        if markers is None:
            return None
        return markers.agg(F.max("seq")).first()[0]

    def write_batch(self, changes: DataFrame, seq: int, deleted: str | None = None,
                    skip_empty: bool = False) -> bool:
        """Commit ``changes`` as batch ``seq``; skip it if that batch is already committed.

        ``deleted`` names a boolean column marking rows that delete their key.
        With ``skip_empty`` a batch without rows is written but never committed,
        so the changes are computed once and an empty batch stays invisible.
        """
        if self.has_batch(seq):
            return False
        data_path = self._write(changes, seq, deleted, "batch")
        if skip_empty and self.spark.read.parquet(data_path).limit(1).count() == 0:
            return False
        _write_marker(self.spark, f"{self.root}/_commits/{seq:020d}", data_path.rsplit("-", 1)[-1],
                      seq, data_path, False)
        return True

    def _write(self, changes: DataFrame, seq: int, deleted: str | None, kind: str) -> str:
        flag = F.col(deleted) if deleted else F.lit(False)
        out = changes.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields],
            flag.alias("_deleted"),
            F.lit(seq).cast("bigint").alias("_seq"),
        )
        data_path = f"{self.root}/{kind}={seq:020d}-{new_version()}"
        out.write.mode("errorifexists").parquet(data_path)
        return data_path

    def _base(self) -> tuple[int, str] | None:
        try:
            bases = self.spark.read.schema(_MARKER_SCHEMA).json(f"{self.root}/_bases/*")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise
        row = bases.agg(F.max(F.struct("seq", "path")).alias("b")).first()
        return None if row is None or row.b is None else (row.b.seq, row.b.path)

    def read(self) -> DataFrame:
        """Current contents: the newest non-deleted change of each key."""
        markers = self._markers()
        empty = self.spark.createDataFrame([], self.schema)
        base = self._base()
        paths = [base[1]] if base else []
        if markers is not None:
            later = markers if base is None else markers.where(F.col("seq") > base[0])
            # One small row per committed batch after the base.
            paths += [r.path for r in later.select("path").distinct().collect()]
        if not paths:
            return empty
        changes = self.spark.read.parquet(*paths)
        newest = changes.groupBy(*self.keys).agg(
            F.max_by(F.struct(*self.values, "_deleted"), "_seq").alias("_row")
        )
        return newest.where(~F.col("_row._deleted")).select(
            *self.keys, *[F.col(f"_row.{v}").alias(v) for v in self.values]
        )

    def compact(self) -> int | None:
        """Write the current contents as a base covering every committed batch, so later
        reads start there. Batch numbers are untouched; compacting twice at the same
        batch is a no-op."""
        seq = self.last_seq()
        if seq is None:
            return None
        base = self._base()
        if base is not None and base[0] >= seq:
            return seq
        data_path = self._write(self.read(), seq, None, "base")
        _write_marker(self.spark, f"{self.root}/_bases/{seq:020d}", data_path.rsplit("-", 1)[-1],
                      seq, data_path, True)
        return seq
