"""Tables that are rewritten while others read them.

Each version is a folder of its own.  A small file names the current one and
is replaced last, in one step.  So a reader sees a whole version, the old or
the new one, also while the next is written and after a crash in between.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CURRENT = "CURRENT"
#: Older versions that stay for readers that have just opened them.
KEPT = 10


class Snapshot:
    """A snapshot table below the folder ``root``, in any store that Spark
    reads.  Versions are numbered by their writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsc.hadoopConfiguration()
        self._written: list[str] = []

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}")

    def _files(self):
        return self._path(CURRENT).getFileSystem(self._conf)

    def current(self) -> tuple[int, str] | None:
        """Number and folder of the current version, None before the first."""
        if not self._files().exists(self._path(CURRENT)):
            return None
        version, folder = self.spark.read.text(f"{self.root}/{CURRENT}").first()[0].split(" ")
        return int(version), f"{self.root}/{folder}"

    def read(self) -> DataFrame | None:
        """The current version, None before the first."""
        found = self.current()
        return self.spark.read.parquet(found[1]) if found else None

    def write(self, table: DataFrame, version: int) -> None:
        """Write a version and make it the current one.  Of the versions that
        this object wrote, all but the newest are deleted."""
        folder = f"version-{version:012d}-{uuid.uuid4().hex}"
        table.write.parquet(f"{self.root}/{folder}")
        self._switch(f"{version} {folder}")
        self._written.append(folder)
        while len(self._written) > KEPT + 1:
            self._files().delete(self._path(self._written.pop(0)), True)

    def _switch(self, text: str) -> None:
        new = self._path(f".{CURRENT}-{uuid.uuid4().hex}")
        out = self._files().create(new, True)
        out.write(bytearray(text.encode()))
        out.close()
        rename = getattr(self._hadoop, "Options$Rename")
        how = self.spark.sparkContext._gateway.new_array(rename, 1)
        how[0] = rename.OVERWRITE
        uri = self._files().makeQualified(self._path(CURRENT)).toUri()
        self._hadoop.FileContext.getFileContext(uri, self._conf).rename(new, self._path(CURRENT), how)
