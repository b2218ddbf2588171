"""Parquet tables in which the rows of a few keys can be replaced.

Rows lie in partitions by ``bucket``, a hash of their key, and ``version``.  A
replacement writes the buckets of its keys anew, under a version of its own, and
leaves the files of all others as they are.  One numbered entry (see ``markers``)
then tells the version that counts in every bucket, so readers see all of a
replacement or nothing of it.  Spark prunes the partitions that don't count.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .markers import add_entry, last_entry

BUCKETS = 1024
_FIRST = "v0"
_PLACE = [T.StructField("write", T.StringType()), T.StructField("bucket", T.IntegerType()), T.StructField("version", T.StringType())]


class Overtaken(RuntimeError):
    """Another run replaced rows of the table meanwhile; nothing was changed."""


class KeyedTable:
    """The table in folder ``path``, whose rows are replaced by the column ``key``.

    ``buckets`` holds for a table that is yet to be created.  Choose far more than
    one replacement has keys.  NULL is a key like any other.  Appending and replacing
    runs take turns: rows appended while their bucket is replaced may be lost.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key
        self._new_buckets = buckets

    def _state(self) -> tuple[int, int, dict[str, str]]:
        """Number of the last entry, number of buckets, and versions of the buckets replaced so far."""
        number, text = last_entry(self.spark, f"{self.path}/_versions")
        if not text:
            return number, self._new_buckets, {}
        state = json.loads(text)
        return number, state["buckets"], state["versions"]

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _write(self, rows: DataFrame, buckets: int, version: Column) -> str:
        """Write rows below a new folder; nobody else writes there, so a failed write disturbs no other."""
        folder = f"{self.path}/write={uuid.uuid4().hex}"
        placed = rows.select(*self.schema.names).withColumn("bucket", self._bucket(buckets)).withColumn("version", version)
        # One file for each bucket, but several for a very large one.
        placed.hint("rebalance", "bucket").write.partitionBy("bucket", "version").parquet(folder)
        return folder

    def _read(self, folder: str) -> DataFrame:
        fields = [*self.schema.fields, *_PLACE]
        return self.spark.read.schema(T.StructType(fields)).option("basePath", self.path).parquet(folder)

    def _live(self, buckets: int, versions: dict[str, str]) -> DataFrame:
        current = [f"{bucket}:{versions.get(str(bucket), _FIRST)}" for bucket in range(buckets)]
        return self._read(self.path).where(F.concat_ws(":", "bucket", "version").isin(current))

    def create(self) -> None:
        """Make the table, empty, if it isn't there."""
        state = json.dumps({"buckets": self._new_buckets, "versions": {}})
        if not last_entry(self.spark, f"{self.path}/_versions")[1]:
            add_entry(self.spark, f"{self.path}/_versions", 1, state)

    def read(self) -> DataFrame:
        return self._live(*self._state()[1:]).select(*self.schema.names)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Rows of the given keys (a column of the key's name), from their buckets alone."""
        _, buckets, versions = self._state()
        return self._matched(keys, self._touched(keys, buckets), buckets, versions, "left_semi")

    def _touched(self, keys: DataFrame, buckets: int) -> list[int]:
        """Buckets of the keys: at most as many numbers as the table has buckets."""
        return [row[0] for row in keys.select(self._bucket(buckets)).distinct().collect()]

    def _matched(self, keys: DataFrame, touched: list[int], buckets: int, versions: dict[str, str], how: str) -> DataFrame:
        """Rows in the touched buckets with (``left_semi``) or without (``left_anti``) one of the keys."""
        rows = self._live(buckets, versions).where(F.col("bucket").isin(touched))
        wanted = keys.select(F.col(self.key).alias("__key"))
        return rows.join(wanted, F.col(self.key).eqNullSafe(F.col("__key")), how).select(*self.schema.names)

    def append(self, rows: DataFrame) -> DataFrame:
        """Add rows; return them as written."""
        _, buckets, versions = self._state()
        version = F.lit(_FIRST)
        if versions:
            known = F.create_map(*[F.lit(x) for pair in versions.items() for x in pair])
            version = F.coalesce(known[self._bucket(buckets).cast("string")], version)
        return self._read(self._write(rows, buckets, version)).select(*self.schema.names)

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows that have one of ``keys``.

        ``keys`` has a column of the key's name.  A key without new rows loses its
        old ones; keys of ``rows`` count as given.  Both are read more than once.
        """
        number, buckets, versions = self._state()
        keys = keys.select(self.key).unionByName(rows.select(self.key)).distinct()
        touched = self._touched(keys, buckets)
        if not touched:
            return
        kept = self._matched(keys, touched, buckets, versions, "left_anti")
        version = f"v{uuid.uuid4().hex}"
        self._write(kept.unionByName(rows.select(*self.schema.names)), buckets, F.lit(version))
        state = {"buckets": buckets, "versions": versions | {str(bucket): version for bucket in touched}}
        if not add_entry(self.spark, f"{self.path}/_versions", number + 1, json.dumps(state)):
            raise Overtaken(self.path)
