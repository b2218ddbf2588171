"""The daily report run: rebuild the six reports and publish them.

All six read the same ``Tables`` snapshot (file listings are fixed when a
table is first read), so they agree with each other.  Each report is written
once, to a new folder of its run.  When all are there, the views under their
names turn to them, in every session that uses the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import reports
from ..sources.publishing import publish_views


def build_reports(tables) -> dict[str, DataFrame]:
    """The six daily reports over one snapshot of the stored tables."""
    return {
        "daily_activity": reports.daily_activity(tables["repo_activity"]),
        "language_usage": reports.language_usage(tables["repo_languages"], tables["repositories"]),
        "license_usage": reports.license_usage(tables["licenses"], tables["repositories"]),
        "organization_join_counts": reports.organization_join_counts(
            tables["accounts"], tables["org_members"], tables["repositories"]
        ),
        "repository_join_counts": reports.repository_join_counts(
            tables["repositories"], tables["commits"], tables["repo_languages"], tables["repo_tags"]
        ),
        "author_summary": reports.author_summary(tables["accounts"], tables["commits"], tables["repositories"]),
    }


def publish_reports(built: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each report below the new ``folder``, publish all of them, and count their rows."""
    for name, report in built.items():
        report.write.parquet(f"{folder}/{name}")
    spark = report.sparkSession
    publish_views(spark, {name: f"{folder}/{name}" for name in built})
    counts = [(name, spark.read.parquet(f"{folder}/{name}").count()) for name in built]
    return spark.createDataFrame(counts, "report string, row_count long")


def run_daily_reports(tables, folder: str) -> DataFrame:
    """Rebuild and publish the daily reports; one row per report with its row count."""
    return publish_reports(build_reports(tables), folder)
