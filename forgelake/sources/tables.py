"""Reading and writing the stored tables.

``Tables`` reads each table once per job, so every step of a job sees one
consistent snapshot.  ``TableStore`` is what load jobs write through: a
``ParquetStore`` appends part folders to Parquet tables on shared storage,
while a ``FrameStore`` keeps appended rows as checkpointed DataFrames, for
dry runs that return what a load would write without touching the tables.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import checkpoint_dir, materialize
from .keyed import BUCKETS, KeyedTable
from .markers import add_entry, last_entry

ALL_TABLES = (
    "accounts", "org_members", "licenses", "repositories", "commits", "repo_tags",
    "repo_languages", "repo_activity", "api_responses", "listing_pages",
    "staged_commits", "seed_orgs",
)

_SCHEMAS = dict(schemas.STORED_TABLES)
_SCHEMAS.update({
    "api_responses": schemas.API_RESPONSES,
    "listing_pages": schemas.LISTING_PAGES,
    "staged_commits": schemas.STAGED_COMMITS,
})


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is one file rather than a folder, on any file system Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(found).isFile()


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lies below ``root``: a Parquet file or folder named ``name.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's designed columns by name, cast to their designed types."""
    schema = _SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table or raw input from ``root`` with its designed schema."""
    return conform(spark.read.parquet(table_path(root, name)), name)


class Tables:
    """The tables below one folder, each read once and reused by every step of a job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def register_views(self, names=ALL_TABLES) -> None:
        """Expose the tables to SQL users as temporary views under their names."""
        for name in names:
            self[name].createOrReplaceTempView(name)


class TableStore:
    """Stored tables a load job reads and appends to."""

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows``; return them as written, so callers can count them cheaply."""
        raise NotImplementedError

    def replace(self, name: str, rows: DataFrame) -> None:
        raise NotImplementedError

    def replace_keys(self, name: str, key: str, keys: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows whose ``key`` is among ``keys`` (a column of that name)."""
        kept = self.read(name).join(keys.select(key), key, "left_anti")
        self.replace(name, kept.unionByName(rows))

    def claim(self, run_id: str) -> None:
        """Record that run ``run_id`` is under way; raise ``RunClaimed`` if it already is or is done.

        Scheduled jobs claim their run (say, the hour they refresh) before the
        first write, so a second, overlapping run of the same slot stops
        instead of appending the same rows again.
        """
        raise NotImplementedError

    def settle(self, run_id: str, done: bool) -> None:
        """End a claim: a run that is done can't be claimed again, one that failed can."""
        raise NotImplementedError

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)


class RunClaimed(RuntimeError):
    """Another run with the same id is under way or done."""


class FrameStore(TableStore):
    """Tables as DataFrames, with appends kept as reliable checkpoints.

    Nothing is written to the source tables: an append materialises the new
    rows below the session's checkpoint folder and unions them onto the
    table.  Load jobs run against it return exactly what they would append.
    """

    def __init__(self, tables: Tables | dict[str, DataFrame]):
        self._base = tables
        self._current: dict[str, DataFrame] = {}
        self._runs: set[str] = set()
        self.appended: dict[str, list[DataFrame]] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._current:
            self._current[name] = self._base[name]
        return self._current[name]

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        rows = materialize(conform(rows, name))
        self.appended.setdefault(name, []).append(rows)
        self._current[name] = self.read(name).unionByName(rows)
        return rows

    def replace(self, name: str, rows: DataFrame) -> None:
        self._current[name] = materialize(conform(rows, name))

    def claim(self, run_id: str) -> None:
        if run_id in self._runs:
            raise RunClaimed(run_id)
        self._runs.add(run_id)

    def settle(self, run_id: str, done: bool) -> None:
        if not done:
            self._runs.discard(run_id)

    def appended_rows(self, name: str) -> DataFrame:
        """Every row appended to ``name`` so far (empty if none)."""
        frames = self.appended.get(name, [])
        if not frames:
            return self.read(name).limit(0)
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df)
        return out


# Tables of which refreshes replace a few keys.
REPLACED_BY = {"repositories": "id", "repo_languages": "repository_id"}


class ParquetStore(TableStore):
    """Parquet tables on shared storage, one folder per table.

    An append adds a uniquely named part folder below the table's current
    folder, so a failed write leaves no visible rows (Spark's commit
    protocol) and readers never see part of an append.  A replacement
    writes a new version folder and then a pointer of the next number to it.
    Readers follow the highest complete pointer, so a replacement that stops
    halfway changes nothing; older versions stay for readers still on them.
    Tables in ``REPLACED_BY`` are kept in ``buckets`` by that key, and replacing
    a few keys rewrites only theirs (see ``keyed``).
    Run claims are numbered likewise below ``_runs`` (see ``markers``), and a
    claim left by a run that died ends after ``claim_hours``.
    """

    def __init__(self, spark: SparkSession, root: str, claim_hours: float = 6, buckets: int = BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.root = root.rstrip("/")
        self.claim_hours = claim_hours

    def _pointers(self, name: str) -> str:
        return f"{self.root}/_current/{name}"

    def _location(self, name: str) -> str:
        return last_entry(self.spark, self._pointers(name))[1] or f"{self.root}/{name}"

    def _keyed(self, name: str, location: str | None = None) -> KeyedTable:
        return KeyedTable(self.spark, location or self._location(name), _SCHEMAS[name], REPLACED_BY[name], self.buckets)

    def create(self, names=tuple(schemas.STORED_TABLES)) -> None:
        """Create the named tables empty, leaving existing ones untouched."""
        for name in names:
            if name in REPLACED_BY:
                self._keyed(name).create()
                continue
            empty = self.spark.createDataFrame([], _SCHEMAS[name])
            empty.write.mode("ignore").parquet(f"{self._location(name)}/part-initial")

    def read(self, name: str) -> DataFrame:
        if name in REPLACED_BY:
            return self._keyed(name).read()
        reader = self.spark.read.option("recursiveFileLookup", "true")
        return conform(reader.schema(_SCHEMAS[name]).parquet(self._location(name)), name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        if name in REPLACED_BY:
            return self._keyed(name).append(conform(rows, name))
        path = f"{self._location(name)}/part-{uuid.uuid4().hex}"
        conform(rows, name).write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def replace(self, name: str, rows: DataFrame) -> None:
        location = f"{self.root}/{name}-v{uuid.uuid4().hex}"
        if name in REPLACED_BY:
            table = self._keyed(name, location)
            table.create()
            table.append(conform(rows, name))
        else:
            conform(rows, name).write.mode("errorifexists").parquet(f"{location}/part-base")
        number = last_entry(self.spark, self._pointers(name))[0] + 1
        while not add_entry(self.spark, self._pointers(name), number, location):
            number += 1

    def replace_keys(self, name: str, key: str, keys: DataFrame, rows: DataFrame) -> None:
        if REPLACED_BY.get(name) != key:
            return super().replace_keys(name, key, keys, rows)
        self._keyed(name).replace_keys(materialize(keys.select(key)), materialize(conform(rows, name)))

    def claim(self, run_id: str) -> None:
        folder = f"{self.root}/_runs/{run_id}"
        number, state = last_entry(self.spark, folder)
        if state == "done" or (state.startswith("until ") and time.time() < float(state.split()[1])):
            raise RunClaimed(run_id)
        until = time.time() + 3600 * self.claim_hours
        if not add_entry(self.spark, folder, number + 1, f"until {until:.0f}"):
            raise RunClaimed(run_id)

    def settle(self, run_id: str, done: bool) -> None:
        folder = f"{self.root}/_runs/{run_id}"
        add_entry(self.spark, folder, last_entry(self.spark, folder)[0] + 1, "done" if done else "failed")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
