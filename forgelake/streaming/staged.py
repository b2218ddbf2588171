"""Draining the staging area with Structured Streaming.

Staged files are immutable; the file stream reads each new file once, and
the checkpoint records which files are done, so a stopped drain resumes
without losing or repeating rows.  Every micro-batch appends only rows that
are not stored yet, so a replayed batch adds nothing.  Commits that can't be
loaded go to a quarantine with their file name.  Accounts are drained before
the commits that refer to them, each with a checkpoint of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators.incremental import drain_rows, malformed_staged_commits
from ..operators.rows import new_rows
from ..sources.staging import STAGED_CSV, unmarked
from ..sources.tables import TableStore

# Staged files hold the commits columns by position, all read as text.
STAGED_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.COMMITS.fields])


def stream_staged_files(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staged CSV files as a stream of text rows with ``file_name`` and ``staged_at``."""
    stream = (
        spark.readStream.options(**STAGED_CSV).option("multiLine", "true")
        .schema(STAGED_TEXT).csv(staging_dir)
    )
    return unmarked(stream, STAGED_TEXT).select(
        "*",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("staged_at"),
    )


def drain_batch(store: TableStore, quarantine_dir: str):
    """The ``foreachBatch`` body of the drain."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = batch.select(*[f.name for f in schemas.STAGED_COMMITS.fields])
        malformed_staged_commits(staged).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        store.append("commits", drain_rows(staged, store["commits"]))

    return handle


def run_drain(staged: DataFrame, store: TableStore, checkpoint: str, quarantine_dir: str) -> None:
    """Load everything in the stream ``staged`` so far into ``commits``, then stop.

    All new files form one micro-batch, so of a commit staged several times the
    latest copy is kept.
    """
    _drain(staged, drain_batch(store, quarantine_dir), checkpoint)


def _drain(staged: DataFrame, handle, checkpoint: str) -> None:
    query = staged.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_staged_accounts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staged account files as a stream of typed rows, with the ``fetch`` they were staged for."""
    reader = spark.readStream.options(**STAGED_CSV).option("multiLine", "true").option("recursiveFileLookup", "true")
    rows = unmarked(reader.schema(schemas.ACCOUNTS).csv(staging_dir), schemas.ACCOUNTS)
    return rows.select("*", F.regexp_extract("_metadata.file_path", r"staged-[^/]+/fetch[^/]+", 0).alias("fetch"))


def new_accounts(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Staged accounts that aren't stored: the latest fetch of each, of equally late ones the row that sorts first."""
    columns = [f.name for f in schemas.ACCOUNTS.fields]
    first = staged.groupBy("id", "fetch").agg(F.min(F.struct(*columns)).alias("row"))
    latest = first.groupBy("id").agg(F.max_by("row", "fetch").alias("row")).select("row.*")
    return new_rows(latest, accounts, "id")


def run_drain_accounts(staged: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Load the accounts in the stream ``staged`` so far that aren't stored yet, then stop."""
    _drain(staged, lambda batch, _: store.append("accounts", new_accounts(batch, store["accounts"])), checkpoint)


def run_hourly_drain(accounts: DataFrame, commits: DataFrame, store: TableStore, work_dir: str) -> None:
    """Drain the staged accounts, and only then the commits that refer to them.

    Progress and the quarantine lie below ``work_dir``.  A run that was stopped,
    also between the two, is simply started again.
    """
    run_drain_accounts(accounts, store, f"{work_dir}/accounts")
    run_drain(commits, store, f"{work_dir}/commits", f"{work_dir}/quarantine")
