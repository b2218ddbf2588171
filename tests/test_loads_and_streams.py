"""Laws of the loads, the refresh and the streams, on the generated tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_root

from forgelake import commands
from forgelake.operators import reports
from forgelake.plans import backfill
from forgelake.sources.tables import FrameStore, Tables, table_path, work_folder
from forgelake.streaming import activity


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, str(data_root() / "sf0.01"))


def test_historical_load_second_run_adds_nothing(tables):
    store = FrameStore(tables)
    first = {r.table_name: r.rows_added for r in backfill.run_historical_load(
        store, tables.seed_orgs, tables.api_responses).collect()}
    second = {r.table_name: r.rows_added for r in backfill.run_historical_load(
        store, tables.seed_orgs, tables.api_responses).collect()}
    assert set(first) == set(backfill.LOADED_TABLES)
    assert sum(first.values()) > 0
    assert all(v == 0 for v in second.values()), second


def test_load_outputs_have_no_repeated_keys(spark):
    data_dir = str(data_root() / "sf0.01")
    for job, keys in [
        (commands.ingest_commits, ["repository_id", "sha"]), (commands.ingest_tags, ["commit_sha", "name"]),
        (commands.ingest_languages, ["repository_id", "language"]), (commands.ingest_licenses, ["key"]),
        (commands.new_commits, ["repository_id", "sha"]), (commands.drain_staged_commits, ["repository_id", "sha"]),
    ]:
        df = job(spark, data_dir)
        assert df.groupBy(*keys).count().filter("count > 1").count() == 0, job.__name__


def test_contributions_sum_to_commit_rows(tables):
    total = reports.contributions(tables.commits).agg(F.sum("contributions")).first()[0]
    assert total == tables.commits.filter("repository_id is not null and author_id is not null").count()


def test_activity_stream_equals_batch_and_survives_restart(spark):
    source = table_path(str(data_root() / "sf0.01"), "repo_activity")
    work = work_folder(spark, "activity-test")
    first = activity.run_distinct_observations(spark, source, f"{work}/sink", f"{work}/cp")
    batch = spark.read.parquet(source).dropna().distinct()
    assert _rows(first) == _rows(batch)
    again = activity.run_distinct_observations(spark, source, f"{work}/sink", f"{work}/cp")
    assert _rows(again) == _rows(batch)


def test_daily_activity_stream_equals_batch(spark):
    source = table_path(str(data_root() / "sf0.01"), "repo_activity")
    work = work_folder(spark, "daily-test")
    streamed = activity.run_daily_counts(spark, source, f"{work}/sink", f"{work}/cp")
    batch = reports.daily_activity(spark.read.parquet(source)).filter("repository_id is not null and date is not null")
    assert _rows(streamed) == _rows(batch)


def test_refresh_stream_equals_batch_refresh(spark):
    data_dir = str(data_root() / "sf0.01")
    assert _rows(commands.refresh_on_change_stream(spark, data_dir)) == _rows(commands.refresh_commits(spark, data_dir))


def test_persist_by_day_replaces_only_the_written_days(spark):
    import datetime as dt

    from forgelake.operators.reports import persist_by_day, read_by_day

    path = work_folder(spark, "by-day-test")
    day = dt.date
    first = spark.createDataFrame([(1, day(2024, 6, 9), 5), (1, day(2024, 6, 10), 6), (2, day(2024, 6, 11), 7)],
                                  "repository_id bigint, date date, number_of_activities bigint")
    persist_by_day(first, path, "2024-06-09", "2024-06-13")
    second = spark.createDataFrame([(3, day(2024, 6, 10), 1)], "repository_id bigint, date date, number_of_activities bigint")
    persist_by_day(second, path, "2024-06-10", "2024-06-11")
    got = sorted(tuple(r) for r in read_by_day(spark, path, "2024-06-01", "2024-07-01").collect())
    assert got == [(1, day(2024, 6, 9), 5), (2, day(2024, 6, 11), 7), (3, day(2024, 6, 10), 1)]
    # A day that has become empty loses its old counts.
    persist_by_day(second, path, "2024-06-10", "2024-06-12")
    got = sorted(tuple(r) for r in read_by_day(spark, path, "2024-06-01", "2024-07-01").collect())
    assert got == [(1, day(2024, 6, 9), 5), (3, day(2024, 6, 10), 1)]


def test_streams_keep_every_row_of_files_finished_in_any_order(spark):
    import os
    import random
    from pathlib import Path

    rows = spark.read.parquet(table_path(str(data_root() / "sf0.01"), "repo_activity"))
    source = work_folder(spark, "activity-files")
    rows.repartitionByRange(6, "datetime_updated").write.parquet(source)
    files = sorted(Path(source.removeprefix("file:")).glob("part-*.parquet"))
    random.Random(3).shuffle(files)
    for age, file in enumerate(files):
        os.utime(file, (1_700_000_000 + 60 * age,) * 2)
    kept = rows.filter("repository_id is not null and datetime_updated is not null")
    work = work_folder(spark, "activity-files-work")
    for _ in range(2):
        # The second run restarts from the checkpoint and adds nothing.
        streamed = activity.run_distinct_observations(spark, source, f"{work}/pairs", f"{work}/pairs-cp")
        assert _rows(streamed) == _rows(kept.distinct())
        streamed = activity.run_daily_counts(spark, source, f"{work}/days", f"{work}/days-cp")
        assert _rows(streamed) == _rows(reports.daily_activity(kept))


def test_pages_of_a_renamed_repository_make_one_set(spark):
    import datetime as dt
    import json

    from forgelake import schemas
    from forgelake.operators import extract

    def page(url, number, count):
        items = [{"sha": f"{number}{i:039d}"} for i in range(count)]
        return (1, 7, f"https://api.example.com/repos/acme/{url}/commits?per_page=100&page={number}", number, 200, json.dumps(items), dt.datetime(2024, 6, number))

    pages = spark.createDataFrame([page("old", 1, 100), page("new", 2, 1)], "owner_id bigint, repository_id bigint, url string, page int, status int, body string, fetched_at timestamp")
    assert extract.complete_page_items(pages, "commits", schemas.COMMIT_ITEM).count() == 101


def test_parquet_store_appends_replaces_and_claims(spark):
    from forgelake.sources.tables import ParquetStore, RunClaimed

    root = work_folder(spark, "store-test")
    store = ParquetStore(spark, root)
    store.create(["repo_languages"])
    assert store["repo_languages"].count() == 0
    rows = spark.createDataFrame([(1, "C", 10), (2, "Go", 20)], "repository_id bigint, language string, used_count bigint")
    store.append("repo_languages", rows)
    store.append("repo_languages", rows.limit(1))
    assert store["repo_languages"].count() == 3
    store.replace("repo_languages", rows.filter("repository_id = 2"))
    assert [tuple(r) for r in ParquetStore(spark, root)["repo_languages"].collect()] == [(2, "Go", 20)]
    store.claim("hour-1")
    with pytest.raises(RunClaimed):
        ParquetStore(spark, root).claim("hour-1")
