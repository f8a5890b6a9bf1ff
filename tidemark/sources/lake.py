"""Lake storage conventions on plain Parquet, through the Hadoop file system API.

A lake table lives under one folder. Every write goes to a new directory and counts only
once Spark has written its ``_SUCCESS`` marker, so a crashed write is never read. No
directory that a running plan reads is ever overwritten.

* ``<table>/changes/_commit_version=<n>/``: change rows of version ``n``.
* ``<table>/snapshot-<n>/``: the table's rows as of version ``n``.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"
CHANGES = "changes"
_VERSION_DIR = re.compile(r"^_commit_version=(\d+)$")
_SNAPSHOT_DIR = re.compile(r"^snapshot-(\d+)(?:-(\d+))?$")


class LakeFS:
    """Minimal file-system access (list, exists, marker files) for lake folders."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._FileUtil = jvm.org.apache.hadoop.fs.FileUtil
        self._ArraySeq = jvm.scala.collection.immutable.ArraySeq
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._Path(path)))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._Path(path)) if s.isDirectory()]

    def list_names(self, path: str, inside: str = "") -> list[str]:
        """Names below a folder, of those that hold a file ``inside`` if given.

        One call returns them all, so that tables of thousands of versions open quickly.
        """
        folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", path.rstrip("/"))
        found = self._fs(path).globStatus(self._Path(f"{folder}/*/{inside}" if inside else f"{folder}/*"))
        joined = self._ArraySeq.unsafeWrapArray(self._FileUtil.stat2Paths(found)).mkString("\n")
        return [p.split("/")[-2 if inside else -1] for p in joined.split("\n") if p]

    def complete(self, path: str) -> bool:
        """A directory written by Spark counts once its ``_SUCCESS`` marker exists."""
        return self.exists(f"{path}/{SUCCESS}")

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._fs(path).create(self._Path(path), True).close()

    def delete(self, path: str) -> None:
        """Delete a folder with its files. Only for folders that the caller has written."""
        self._fs(path).delete(self._Path(path), True)

    def version_numbers(self, table_path: str) -> list[int]:
        """Every change-feed version folder, complete or not (a number is never reused)."""
        base = f"{table_path}/{CHANGES}"
        return sorted(int(m.group(1)) for m in (_VERSION_DIR.match(n) for n in self.list_names(base)) if m)

    def unused(self, path: str) -> str:
        """The first of ``<path>-1``, ``<path>-2``, … that does not exist."""
        attempt = 1
        while self.exists(f"{path}-{attempt}"):
            attempt += 1
        return f"{path}-{attempt}"

    def new_snapshot_dir(self, table_path: str, version: int) -> str:
        """A snapshot folder name for ``version`` that does not exist yet."""
        attempt = 0
        while self.exists(f"{table_path}/snapshot-{version}-{attempt}"):
            attempt += 1
        return f"{table_path}/snapshot-{version}-{attempt}"

    def committed_versions(self, table_path: str) -> list[int]:
        """Change-feed versions whose directory is completely written, ascending."""
        base = f"{table_path}/{CHANGES}"
        return sorted(int(m.group(1)) for m in (_VERSION_DIR.match(n) for n in self.list_names(base, SUCCESS)) if m)

    def snapshots(self, table_path: str) -> list[tuple[int, int, str]]:
        """Completed snapshot directories as (version, attempt, name), ascending."""
        out = []
        for name in self.list_names(table_path, SUCCESS):
            if m := _SNAPSHOT_DIR.match(name):
                out.append((int(m.group(1)), int(m.group(2) or 0), name))
        return sorted(out)


def version_dir(table_path: str, version: int) -> str:
    return f"{table_path}/{CHANGES}/_commit_version={version}"


def quote_name(name: str) -> str:
    """Quote a (possibly two-part) table or database name for DDL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
