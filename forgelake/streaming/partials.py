"""Daily reports from stored partial results.

Reports over all commits or all activity would read these tables whole every day,
though only one day's rows are new.  So each run counts just the rows it hasn't
seen, and stores the counts in a folder of their own.  Counts by author and
repository, and by repository and day, can be added up.  The reports are computed
from those sums, and equal a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports

PAIR_COUNTS = "author_id BIGINT, repository_id BIGINT, shas BIGINT, contributions BIGINT"
DAY_COUNTS = "repository_id BIGINT, date DATE, number_of_activities BIGINT"


def pair_counts(commits: DataFrame) -> DataFrame:
    """Commits with a sha, and all commit rows, by author and repository (both non-NULL)."""
    linked = commits.where("author_id IS NOT NULL AND repository_id IS NOT NULL")
    return linked.groupBy("author_id", "repository_id").agg(F.count("sha").alias("shas"), F.count(F.lit(1)).alias("contributions"))


def store_counts(rows: DataFrame, count: Callable[[DataFrame], DataFrame], folder: str, checkpoint: str) -> None:
    """Count the rows of a stream that no run before has counted; keep the result below ``folder``.

    Each batch has a folder by its number, so one that is repeated after a stop counts once.
    """
    query = (
        rows.writeStream.foreachBatch(lambda batch, number: count(batch).write.mode("overwrite").parquet(f"{folder}/batch={number}"))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _summed(spark: SparkSession, folder: str, schema: str, keys: list[str]) -> DataFrame:
    stored = spark.read.schema(schema).parquet(folder)
    counts = [name for name in stored.columns if name not in (*keys, "batch")]
    return stored.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in counts])


def author_summary(spark: SparkSession, folder: str, accounts: DataFrame, repositories: DataFrame) -> DataFrame:
    """Commits and distinct repositories per author, from stored counts of commits."""
    pairs = _summed(spark, folder, PAIR_COUNTS, ["author_id", "repository_id"])
    return reports.author_summary_of_pairs(accounts, pairs, repositories)


def contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Commit rows per repository and author, from stored counts of commits."""
    pairs = _summed(spark, folder, PAIR_COUNTS, ["author_id", "repository_id"])
    return pairs.select("repository_id", F.col("author_id").alias("contributor_id"), "contributions")


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Observations per repository and UTC day, newest day first, from stored counts of activity."""
    days = _summed(spark, folder, DAY_COUNTS, ["repository_id", "date"])
    return days.orderBy(F.col("date").desc_nulls_first(), F.col("number_of_activities").desc_nulls_first())
