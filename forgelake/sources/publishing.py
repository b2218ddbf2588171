"""Publishing finished tables to SQL users, as views of the session's catalog.

Every run writes new folders and only then points the views to them.  A reader sees
the tables of one run or of the next, never half of one, and a query that has
started keeps the files it reads.  Old folders stay until an operator of the
storage removes them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def publish_views(spark: SparkSession, folders: dict[str, str], database: str | None = None) -> None:
    """Let each name stand for the Parquet table in its folder, for every session of the catalog."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, folder in folders.items():
        view = f"`{database}`.`{name}`" if database else f"`{name}`"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{folder}`")
