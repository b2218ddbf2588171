"""Reports from stored partial results equal full rebuilds, day by day."""

from collections import Counter

from pyspark.sql import functions as F

from conftest import data_root

from forgelake import schemas
from forgelake.operators import reports
from forgelake.sources.tables import Tables, work_folder
from forgelake.streaming import partials
from forgelake.streaming.activity import parquet_stream


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _parts(table, *columns):
    """The table's rows (repeated ones included) in three parts."""
    part = F.pmod(F.xxhash64(*columns), F.lit(3))
    return [table.where(part == i) for i in range(3)]


def test_reports_of_every_day_equal_full_rebuilds(spark):
    t = Tables(spark, str(data_root() / "odd"))
    work = work_folder(spark, "partials-test")
    for commits, activity in zip(_parts(t.commits, "sha"), _parts(t.repo_activity, "datetime_updated"), strict=True):
        commits.write.mode("append").parquet(f"{work}/commits")
        activity.write.mode("append").parquet(f"{work}/activity")
        # The second run finds nothing new.
        for _ in range(2):
            stream = parquet_stream(spark, f"{work}/commits", schemas.COMMITS)
            partials.store_counts(stream, partials.pair_counts, f"{work}/pairs", f"{work}/pairs-done")
            stream = parquet_stream(spark, f"{work}/activity", schemas.REPO_ACTIVITY)
            partials.store_counts(stream, reports.daily_activity, f"{work}/days", f"{work}/days-done")
        so_far = spark.read.parquet(f"{work}/commits")
        assert _rows(partials.author_summary(spark, f"{work}/pairs", t.accounts, t.repositories)) == _rows(reports.author_summary(t.accounts, so_far, t.repositories))
        assert _rows(partials.contributions(spark, f"{work}/pairs")) == _rows(reports.contributions(so_far))
        assert _rows(partials.daily_activity(spark, f"{work}/days")) == _rows(reports.daily_activity(spark.read.parquet(f"{work}/activity")))
