"""Activity observations as a stream.

Polls record the same ``(repository, update time)`` many times and sometimes
late.  The event time is the observed update time; a watermark bounds how
late a row may arrive (4 days by default), which also bounds the state the
de-duplication and the daily windows keep.  Both queries are checkpointed,
so a restart resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..sources.tables import is_file

DEFAULT_LATENESS = "4 days"


def parquet_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table (a folder of files, or one file) as a stream.

    All files that are there form one micro-batch: writers finish files in any
    order, and a watermark that moved between them would drop rows as late.

    A file stream watches a folder; a table stored as a single file is read
    as its folder filtered to that file's name.
    """
    reader = spark.readStream.schema(schema)
    clean = path.rstrip("/")
    if is_file(spark, clean):
        folder, name = clean.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def read_activity_stream(spark: SparkSession, path: str) -> DataFrame:
    """The activity table's Parquet files as a stream."""
    return parquet_stream(spark, path, schemas.REPO_ACTIVITY)


def distinct_observations(observations: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Each non-NULL (repository_id, datetime_updated) once, however many polls saw it.

    The event time is part of the key, so a pair's state is dropped once the
    watermark passes it; rows arriving later than ``lateness`` are dropped.
    """
    return (
        observations.filter(F.col("repository_id").isNotNull() & F.col("datetime_updated").isNotNull())
        .withWatermark("datetime_updated", lateness)
        .dropDuplicates(["repository_id", "datetime_updated"])
    )


def daily_counts(observations: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Observations per repository and UTC day, as one-day tumbling windows."""
    return (
        observations.filter(F.col("repository_id").isNotNull() & F.col("datetime_updated").isNotNull())
        .withWatermark("datetime_updated", lateness)
        .groupBy(F.window("datetime_updated", "1 day"), "repository_id")
        .agg(F.count(F.lit(1)).alias("number_of_activities"))
        .select("repository_id", F.to_date(F.col("window.start")).alias("date"), "number_of_activities")
    )


def run_distinct_observations(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Record each observation once into Parquet at ``sink``; process what is there and stop.

    The file sink commits each micro-batch exactly once, so a restart from
    ``checkpoint`` never writes a pair twice.
    """
    query = (
        distinct_observations(read_activity_stream(spark, source), lateness)
        .writeStream.format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(schemas.REPO_ACTIVITY).parquet(sink)


def _upsert_counts(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch replaces its own folder, so a replayed batch
        # overwrites what it wrote before instead of adding to it.
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def run_daily_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Maintain daily counts at ``sink`` in update mode; return the latest count of each window.

    Every micro-batch writes the windows it changed; the newest batch's value
    of a window is its count.  This includes windows the watermark has not
    closed yet, which append mode would hold back.
    """
    query = (
        daily_counts(read_activity_stream(spark, source), lateness)
        .writeStream.outputMode("update")
        .foreachBatch(_upsert_counts(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return latest_counts(spark, sink)


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest count of each (repository_id, date) written by ``run_daily_counts``."""
    written = spark.read.parquet(sink)
    latest = written.groupBy("repository_id", "date").agg(
        F.max_by("number_of_activities", "batch_id").alias("number_of_activities")
    )
    return latest.select("repository_id", "date", F.col("number_of_activities").cast("bigint"))


# Reference SQL: the final results of both streams, stated over the table.
DISTINCT_OBSERVATIONS_SQL = """
SELECT DISTINCT repository_id, datetime_updated FROM repo_activity
WHERE repository_id IS NOT NULL AND datetime_updated IS NOT NULL
"""

DAILY_COUNTS_SQL = """
SELECT repository_id, CAST(datetime_updated AS DATE) AS date, count(*) AS number_of_activities
FROM repo_activity WHERE repository_id IS NOT NULL AND datetime_updated IS NOT NULL
GROUP BY 1, 2
"""
