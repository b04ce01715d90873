"""Keyed tables updated from streaming micro-batches, exactly once.

A table is a folder of versions ``v<batch id>``.  A small table is written whole
in each version.  A table with ``buckets`` is split by a hash of its key; a
version then holds only the buckets that its batch touched, and readers take
each bucket from the newest version that has it.  So the cost of a batch follows
the keys in it, not the size of the table.

A version is published by renaming a temporary folder.  A replayed batch id
finds its version already published and does nothing, so restarts and replays
never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PREFIX = "v"
_WIDTH = 12
_BUCKET = "_bucket="
#: For tables that grow with the number of wallets or transactions.  A table keeps the number it began with.
BUCKETS = 64


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, buckets: int = 1):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.buckets = buckets
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._known: dict[int, list[str]] = {}

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def _versions(self) -> list[int]:
        return sorted(int(n[len(_PREFIX):]) for n in self._names(self.root) if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit())

    def _dir(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:0{_WIDTH}d}"

    def _parts(self, version: int) -> list[str]:
        """Folders of a version, each a bucket; versions never change, so each is listed once."""
        if version not in self._known:
            names = self._names(self._dir(version)) if self.buckets > 1 else [""]
            self._known[version] = [n for n in names if not n or n.startswith(_BUCKET)]
        return self._known[version]

    def newest(self) -> int:
        """The newest version; -1 if there is none."""
        return max(self._versions(), default=-1)

    def has(self, version: int) -> bool:
        return version in self._versions()

    def files(self, before: int | None = None) -> dict[str, str]:
        """The folder that holds the newest state of each bucket."""
        return {part: f"{self._dir(v)}/{part}" for v in self._versions() if before is None or v < before for part in self._parts(v)}

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest state (of versions older than ``before`` if given); empty if none."""
        return self._read(list(self.files(before).values()))

    def publish(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as ``version`` unless that version already exists."""
        if not self.has(version):
            self._publish(version, df.select(*[f.name for f in self.schema]).write)

    def _publish(self, version: int, writer) -> None:
        tmp = f"{self.root}/_tmp-{version:0{_WIDTH}d}"
        writer.mode("overwrite").parquet(tmp)
        self._fs.rename(self._path(tmp), self._path(self._dir(version)))

    def upsert(self, version: int, updates: DataFrame, key: list[str]) -> None:
        """New version = previous rows whose key is not updated, plus the updates."""
        if self.has(version):
            return
        updates = updates.select(*[f.name for f in self.schema]).persist()  # a batch is read more than once
        try:
            if self.buckets == 1:
                self.publish(version, self._merged(self.read(before=version), updates, key))
                return
            bucket = F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int")
            touched = {f"{_BUCKET}{row[0]}" for row in updates.select(bucket).distinct().collect()}
            previous = self._read([folder for part, folder in self.files(before=version).items() if part in touched])
            rows = self._merged(previous, updates, key).withColumn(_BUCKET[:-1], bucket)
            self._publish(version, rows.repartition(max(1, len(touched)), _BUCKET[:-1]).write.partitionBy(_BUCKET[:-1]))
        finally:
            updates.unpersist()

    @staticmethod
    def _merged(previous: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
        return previous.join(updates.select(*key).distinct(), key, "left_anti").select(*updates.columns).unionByName(updates)

    def replace_where(self, version: int, updates: DataFrame, key: list[str]) -> None:
        """Like :meth:`upsert`, but every previous row sharing a key with the updates goes."""
        self.upsert(version, updates, key)


class AppendTable:
    """An append-only table: one part folder per version, read as the union of parts.

    Writing a version that already exists does nothing, so replaying a
    batch never duplicates rows, and nothing old is rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.inner = SnapshotTable(spark, root, schema)
        self.spark = spark
        self.schema = schema

    def read(self, before: int | None = None) -> DataFrame:
        versions = [v for v in self.inner._versions() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self.inner._dir(v) for v in versions])

    def append(self, version: int, df: DataFrame) -> None:
        self.inner.publish(version, df)
