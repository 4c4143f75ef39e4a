"""A keyed table on shared storage, merged by snapshots.

Each merge reads the current snapshot, unions the new rows, keeps one row
per key with the given merge function, and writes the result as a new
numbered snapshot.  Spark's commit writes ``_SUCCESS`` last, so a reader
takes the highest snapshot that has it: a job stopped mid-write leaves the
previous snapshot in force, and re-running it is safe because merging is
idempotent (the same newest row per key wins again).  Nothing is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_SNAPSHOT = re.compile(r"^v(\d{6,})$")


class KeyedTable:
    def __init__(self, path: str, key: tuple[str, ...], order: str,
                 merge: Callable[[DataFrame], DataFrame]):
        self.path = path
        self.key = key
        self.order = order
        self._merge = merge

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _snapshots(self, spark: SparkSession) -> list[tuple[int, bool]]:
        root, fs = self._fs(spark)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            m = _SNAPSHOT.match(status.getPath().getName())
            if m:
                done = fs.exists(status.getPath().suffix("/_SUCCESS"))
                out.append((int(m.group(1)), done))
        return sorted(out)

    def current(self, spark: SparkSession) -> str | None:
        done = [v for v, ok in self._snapshots(spark) if ok]
        return f"{self.path}/v{done[-1]:06d}" if done else None

    def read(self, spark: SparkSession) -> DataFrame:
        cur = self.current(spark)
        if cur is None:
            raise FileNotFoundError(f"no complete snapshot under {self.path}")
        return spark.read.parquet(cur)

    def merge(self, spark: SparkSession, rows: DataFrame) -> str:
        """Merge ``rows`` into the table; returns the new snapshot path."""
        cur = self.current(spark)
        combined = rows if cur is None else spark.read.parquet(cur).unionByName(rows.select(*spark.read.parquet(cur).columns))
        merged = self._merge(combined)
        versions = [v for v, _ in self._snapshots(spark)]
        target = f"{self.path}/v{(max(versions) + 1 if versions else 1):06d}"
        merged.write.mode("errorifexists").parquet(target)
        return target
