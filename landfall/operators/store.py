"""Target tables kept as versioned Parquet folders of write segments.

A target ``schema.table`` lives under ``<root>/<schema>/<table>/``.  A full refresh
starts a new version folder; every write (the refresh itself, or a later append) adds
one segment folder inside the current version.  Segments are written through Spark's
commit protocol, so a failed write leaves no visible rows, and a refresh replaces the
target only once its conversion fully succeeded.  The current version is the newest
one holding a committed segment (Spark's ``_SUCCESS`` marker).  Nothing is ever
deleted: old versions stay until an operator removes them.

Rows written are counted in the new segment after the commit.  Rows may carry two columns
that say which entity loaded them and from which file (ORIGIN).  They lie in the files, so that
rows can be counted and withdrawn by file, but readers get them only on request.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from landfall.session import hadoop_fs


#: Which entity loaded a row, and from which file.
ORIGIN = ("_loaded_by", "_loaded_from")


def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class FolderStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, schema: str, table: str) -> str:
        return f"{self.root}/{schema}/{table}"

    def _segments(self, fs, version_path) -> list[str]:
        """Committed segment folders of a version (those with Spark's success marker)."""
        out = []
        for seg in fs.listStatus(version_path):
            if seg.isDirectory() and seg.getPath().getName().startswith("seg="):
                if fs.exists(seg.getPath().suffix("/_SUCCESS")):
                    out.append(seg.getPath().toString())
        return sorted(out)

    def _committed(self, fs, version_path) -> bool:
        return bool(self._segments(fs, version_path))

    def versions(self, schema: str, table: str) -> list[str]:
        fs, path = hadoop_fs(self.spark, self.table_path(schema, table))
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v=") and self._committed(fs, status.getPath()):
                found.append(name)
        return sorted(found)

    def current(self, schema: str, table: str) -> str | None:
        v = self.versions(schema, table)
        return f"{self.table_path(schema, table)}/{v[-1]}" if v else None

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def read(self, schema: str, table: str, origin: bool = False) -> DataFrame | None:
        """The current version's rows: every committed segment, nothing else; with ``origin``, also where they are from."""
        path = self.current(schema, table)
        if not path:
            return None
        fs, jpath = hadoop_fs(self.spark, path)
        rows = self.spark.read.option("mergeSchema", "true").parquet(*self._segments(fs, jpath))
        return rows if origin else rows.drop(*ORIGIN)

    def targets(self) -> list[tuple[str, str]]:
        fs, path = hadoop_fs(self.spark, self.root)
        out = []
        if not fs.exists(path):
            return out
        for s in fs.listStatus(path):
            if not s.isDirectory() or s.getPath().getName().startswith("_"):
                continue
            for t in fs.listStatus(s.getPath()):
                if t.isDirectory():
                    schema, table = s.getPath().getName(), t.getPath().getName()
                    if self.current(schema, table):
                        out.append((schema, table))
        return sorted(out)

    def _count(self, segment: str, by: tuple[str, ...]) -> int | DataFrame:
        rows = self._read(segment)
        return rows.groupBy(*by).count() if by else rows.count()

    def _write_segment(self, df: DataFrame, version_path: str, name: str | None = None,
                       by: tuple[str, ...] = ()) -> int | DataFrame:
        """Write one segment; a named segment that already committed is not written again."""
        segment = f"{version_path}/seg={name or _stamp()}"
        fs, path = hadoop_fs(self.spark, segment)
        if name is not None:
            _, vpath = hadoop_fs(self.spark, version_path)
            done = [p for p in (self._segments(fs, vpath) if fs.exists(vpath) else [])
                    if p.rsplit("/", 1)[-1].startswith(f"seg={name}")]
            if done:
                return self._count(done[0], by)
        if fs.exists(path):
            # An earlier attempt left an uncommitted folder; readers skip it.
            segment = f"{segment}-{_stamp()}"
        df.write.mode("errorifexists").parquet(segment)
        return self._count(segment, by)

    def replace(self, df: DataFrame, schema: str, table: str, by: tuple[str, ...] = ()) -> int | DataFrame:
        """Write ``df`` as a new version, which becomes current only once committed; returns how many rows it has, or their counts ``by`` columns."""
        return self._write_segment(df, f"{self.table_path(schema, table)}/v={_stamp()}", by=by)

    def append(self, df: DataFrame, schema: str, table: str, segment: str | None = None,
               by: tuple[str, ...] = ()) -> int | DataFrame:
        """Add ``df``'s rows as a new segment of the current version (or start one).

        A ``segment`` name makes the append idempotent: replaying it after a failure
        finds the committed segment and writes nothing twice.
        """
        path = self.current(schema, table)
        if path is None:
            path = f"{self.table_path(schema, table)}/v={_stamp()}"
        return self._write_segment(df, path, segment, by)

    def row_count(self, schema: str, table: str) -> int:
        df = self.read(schema, table)
        return 0 if df is None else df.count()
