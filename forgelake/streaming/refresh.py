"""Refreshing changed repositories from the change feed, as a stream.

The change feed is a folder of CSV files; each micro-batch of feed rows
drives the commit, tag and language refresh of its repositories.  The
refresh is insert-if-absent and the language replacement is keyed by
repository, so replaying a batch after a restart writes nothing new; the
checkpoint records which feed files are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..plans.refresh import run_refresh
from ..sources.staging import FEED_CSV
from ..sources.tables import TableStore


def stream_change_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The change feed folder as a stream of feed rows."""
    return (
        spark.readStream.options(**FEED_CSV)
        .schema(schemas.CHANGE_FEED).csv(feed_dir)
    )


def run_refresh_stream(spark: SparkSession, feed_dir: str, store: TableStore, responses: DataFrame,
                       checkpoint: str) -> None:
    """Refresh commits, tags and languages for every feed batch available, then stop."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_refresh(store, batch, responses)

    query = (
        stream_change_feed(spark, feed_dir)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
