"""A Parquet table with one row for each key, changed by upserts that rewrite only part of it.

Rows lie in hash buckets of their key.  An upsert reads and writes the buckets
of its own keys and leaves all others as they are, so a small change costs a
small part of the table.  Each upsert writes a version folder with the buckets
it changed; a bucket's newest complete version is the valid one, so readers never
see half an upsert, and one that failed leaves no trace.  One writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BucketedTable:
    """The table at ``path``; ``buckets`` must stay the same for its whole life."""

    spark: SparkSession
    path: str
    key: str
    schema: str
    buckets: int = 64

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _folders(self, path: str, prefix: str) -> dict[int, str]:
        """Numbered folders ``<prefix>=<number>`` under ``path``."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        if prefix == "bucket" and "_SUCCESS" not in names:
            return {}
        return {int(n.split("=")[1]): f"{path}/{n}" for n in names if n.startswith(f"{prefix}=")}

    def versions(self) -> dict[int, int]:
        """The version that holds the valid rows of each bucket."""
        return {b: v for v, path in sorted(self._folders(self.path, "v").items()) for b in self._folders(path, "bucket")}

    def read(self, *buckets: int) -> DataFrame:
        """All rows, or those of the given buckets."""
        paths = [f"{self.path}/v={v}/bucket={b}" for b, v in self.versions().items() if not buckets or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def upsert(self, changes: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Combine ``changes`` with the table's rows of the same buckets.

        ``merge`` gets stored and changed rows together and returns one for each
        key, so it must give a stored row back as it is.  ``changes`` is read
        twice: once for its buckets, once for its rows.
        """
        touched = [row[0] for row in changes.select(self._bucket()).distinct().collect()]
        if not touched:
            return
        merged = merge(self.read(*touched).unionByName(changes))
        version = max(self._folders(self.path, "v"), default=-1) + 1
        placed = merged.withColumn("bucket", self._bucket()).repartition(len(touched), "bucket")
        placed.write.partitionBy("bucket").parquet(f"{self.path}/v={version}")
