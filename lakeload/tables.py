"""Versioned Parquet tables with an atomic switch to each new version.

Parquet has no row-level update, so every change to a table is written as a complete new
version in its own folder (``v<n>``); the version becomes visible only when its commit
marker (``_commits/v<n>``) is created, which is a single atomic file creation on every
Hadoop file system. Readers take the highest committed version. A job that stops after
writing data but before its marker leaves an invisible folder, which the next commit of
the same version number overwrites. Folders are never deleted here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """A table stored as committed versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.path).getFileSystem(conf)

    def _commit_dir(self):
        return self._Path(f"{self.path}/_commits")

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        d = self._commit_dir()
        if not self._fs.exists(d):
            return []
        out = []
        for st in self._fs.listStatus(d):
            name = st.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        """The given (default: latest committed) version."""
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version of {self.path}")
        return self.spark.read.parquet(f"{self.path}/v{v}")

    def bytes_stored(self) -> int:
        """Size of the files of the current version."""
        return self._fs.getContentSummary(self._Path(f"{self.path}/v{self.current_version()}")).getLength()

    def write_uncommitted(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write the data of the next version without making it visible (returns its number)."""
        v = (self.current_version() or 0) + 1
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{self.path}/v{v}")
        return v

    def commit(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as the next version and switch readers to it in one step."""
        v = self.write_uncommitted(df, partition_by)
        marker = self._Path(f"{self.path}/_commits/v{v}")
        self._fs.mkdirs(self._commit_dir())
        self._fs.create(marker, False).close()
        return v
