"""Publishing clean tables: copies in which the designed keys and references hold.

Parents come first, and each child is held against the rows its parents kept, so
one missing account also takes its repositories, their commits and the tags of
those.  What is left out goes to a quarantine with the reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..session import materialize
from ..sources.publishing import publish_views

# Every table after those it refers to.
CLEAN_ORDER = ("accounts", "licenses", "org_members", "repositories", "commits", "repo_tags", "repo_languages", "repo_activity")

# A reference that may be missing: it is emptied, and the row stays.
OPTIONAL = {("repositories", "license_key")}


def with_reasons(table: str, rows: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``reason``: why the row can't stay, NULL if it can.

    The values of a reference are reduced to the distinct ones without a parent
    before they meet the rows.  Those are few, so as a rule the rows, however
    skewed, are not shuffled.
    """
    key = schemas.KEYS[table][0]
    references = [(column, parent, parent_key) for child, column, parent, parent_key in schemas.REFERENCES if child == table]
    needed = [*key, *(c for c, *_ in references if c not in key and (table, c) not in OPTIONAL)]
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} is NULL")) for c in needed]
    columns = rows.columns
    for column, parent, parent_key in references:
        value, lost = f"_{column}_value", F.col(f"_{column}_value").isNotNull()
        values = rows.select(F.col(column).alias(value)).where(F.col(value).isNotNull()).distinct()
        orphans = materialize(values.join(kept[parent].select(F.col(parent_key).alias(value)), value, "left_anti"))
        rows = rows.join(orphans, F.col(column) == F.col(value), "left")
        if (table, column) in OPTIONAL:
            rows = rows.withColumn(column, F.when(~lost, F.col(column)))
        else:
            reasons.append(F.when(lost, F.lit(f"{column} is in no kept row of {parent}")))
    return rows.select(*columns, F.nullif(F.concat_ws("; ", *reasons), F.lit("")).alias("reason"))


def publish_clean_tables(tables, folder: str, database: str = "clean") -> DataFrame:
    """Write the eight clean tables and the quarantine below the new ``folder``, then publish them.

    Returns for each table the rows read, rejected, repeated (beyond one for each
    key) and kept.  SQL users find the clean tables in ``database``; the stored
    ones stay as they are.
    """
    kept: dict[str, DataFrame] = {}
    counts = []
    for name in CLEAN_ORDER:
        stored = tables[name]
        spark = stored.sparkSession
        rows = with_reasons(name, stored, kept)
        rows.where("reason IS NOT NULL").write.parquet(f"{folder}/quarantine/{name}")
        rows.where("reason IS NULL").drop("reason").dropDuplicates(list(schemas.KEYS[name][0])).write.parquet(f"{folder}/tables/{name}")
        kept[name] = spark.read.parquet(f"{folder}/tables/{name}")
        read, rejected, left = (df.count() for df in (stored, spark.read.parquet(f"{folder}/quarantine/{name}"), kept[name]))
        counts.append((name, read, rejected, read - rejected - left, left))
    publish_views(spark, {name: f"{folder}/tables/{name}" for name in CLEAN_ORDER}, database)
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_rejected long, rows_repeated long, rows_kept long")
