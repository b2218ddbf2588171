"""Tags kept up to date from new responses, against a computation over all of them."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from conftest import data_root

from forgelake import commands, schemas
from forgelake.operators import extract
from forgelake.sources.tables import FrameStore, Tables, work_folder
from forgelake.streaming import pages
from forgelake.streaming.activity import parquet_stream

COLUMNS = ["repository_id", "page", "pos", "item", "fetched_at"]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _page(repository, number, names, hour, status=200):
    """A made-up tag page."""
    items = [{"name": name, "zipball_url": None, "commit": {"sha": f"{repository}-{name}"}} for name in names]
    url = f"https://api.example.com/repos/acme/r{repository}/tags?per_page=100&page={number}"
    return (1, repository, url, number, status, json.dumps(items), dt.datetime(2024, 6, 1, hour))


def test_one_job_run_equals_the_full_load(spark):
    for scale in ("sf0.1", "odd"):
        data_dir = str(data_root() / scale)
        assert _rows(commands.tag_updates(spark, data_dir)) == _rows(commands.ingest_tags(spark, data_dir))


def test_state_fed_in_parts_equals_all_responses(spark):
    tables = Tables(spark, str(data_root() / "sf0.1"))
    responses = tables.api_responses.where("url LIKE '%/tags%'").withColumn("part", F.pmod(F.xxhash64("url", "fetched_at"), F.lit(3)))
    state = pages.tag_pages(spark, f"{work_folder(spark, 'pages-test')}/state", buckets=8)
    store = FrameStore(tables)
    for part in (2, 0, 0, 1):
        # Parts come in any order, and one comes again.
        pages.update_tags(responses.where(F.col("part") == part).drop("part"), state, store)
    whole = extract.complete_page_items(responses.drop("part").where("repository_id IS NOT NULL"), "tags", schemas.TAG_ITEM)
    assert whole.count() > 0
    assert _rows(pages.items_of_complete_sets(state.read()).select(*COLUMNS)) == _rows(whole.select(*COLUMNS))


def test_a_late_page_completes_a_set_without_the_earlier_responses(spark):
    work = work_folder(spark, "pages-test")
    accounts = spark.createDataFrame([(1, "acme", "Organization")], "id bigint, login string, type string")
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.STORED_TABLES.items()}
    repositories = spark.createDataFrame([(7, 1), (8, 1)], "id bigint, organization_id bigint")
    store = FrameStore(empty | {
        "accounts": empty["accounts"].unionByName(accounts, allowMissingColumns=True),
        "repositories": empty["repositories"].unionByName(repositories, allowMissingColumns=True),
    })
    state = pages.tag_pages(spark, f"{work}/state", buckets=4)
    full = [f"v{i}" for i in range(100)]

    def run(*rows):
        spark.createDataFrame(list(rows), schemas.API_RESPONSES).write.mode("append").parquet(f"{work}/responses")
        pages.run_tag_updates(parquet_stream(spark, f"{work}/responses", schemas.API_RESPONSES), state, store, f"{work}/checkpoint")
        return store["repo_tags"].count()

    # Repository 7 lacks its second page, which then fails, and then comes.
    assert run(_page(7, 1, full, 1), _page(8, 1, ["a"], 1)) == 1
    assert run(_page(7, 2, [], 2, status=500)) == 1
    assert run(_page(7, 2, ["last"], 3)) == 102
    assert run(_page(8, 1, ["b", "a"], 4)) == 103
    assert store["repo_tags"].distinct().count() == 103
