"""Fetching with retries from stub services, and draining accounts before commits."""

import datetime as dt
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle

from forgelake import schemas
from forgelake.sources import retries
from forgelake.sources.tables import  work_folder

# The stub service below runs inside Spark's Python workers, which cannot
# import this test module; ship its code with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FailingService:
    """A made-up service that notes each request in a file, and fails once for some urls."""

    def __init__(self, folder, fails):
        self.folder, self.fails = folder, fails

    def __call__(self, url):
        seen = Path(self.folder, url)
        with seen.open("a") as file:
            file.write("x")
        first = len(seen.read_text()) == 1
        if self.fails and first and url in ("slow", "down"):
            if url == "slow":
                raise TimeoutError("made up")
            return 503, "busy"
        return {"gone": (404, "no"), "never": (500, "still")}.get(url, (200, f"<{url}>"))


URLS = ["slow", "down", "gone", "never", "fine", "fine", "more", None]


def fetched(spark, service, log, **options):
    urls = spark.createDataFrame([(u,) for u in URLS], "url string")
    answers = retries.fetch_with_retries(urls, retries.live_service(service, tasks=2, requests_per_hour=10**9), log, **options)
    return {r.url: (r.attempts, r.status, r.body) for r in answers.collect()}


def test_failures_change_only_the_attempts(spark, tmp_path):
    folders = [tmp_path / name for name in ("calm", "rough")]
    for folder in folders:
        folder.mkdir()
    calm, rough = (fetched(spark, FailingService(str(f), f.name == "rough"), work_folder(spark, "answers"), most=2) for f in folders)
    assert {u: a[1:] for u, a in calm.items()} == {u: a[1:] for u, a in rough.items()}
    assert {u: a[0] for u, a in calm.items()} == {"slow": 1, "down": 1, "gone": 1, "never": 2, "fine": 1, "more": 1}
    assert {u: a[0] for u, a in rough.items()} == {"slow": 2, "down": 2, "gone": 1, "never": 2, "fine": 1, "more": 1}


def test_a_restart_asks_only_for_what_the_log_lacks(spark, tmp_path):
    service, log = FailingService(str(tmp_path), True), work_folder(spark, "answers")
    asked = retries.live_service(service, tasks=1, requests_per_hour=10**9)
    slices = 0

    def stops(requests):
        nonlocal slices
        slices += 1
        if slices == 3:
            raise KeyboardInterrupt
        return asked(requests)

    with pytest.raises(KeyboardInterrupt):
        retries.fetch_with_retries(spark.createDataFrame([(u,) for u in URLS], "url string"), stops, log, most=2)
    before = {p.name for p in tmp_path.iterdir()}
    got = fetched(spark, service, log, most=2)
    assert before and len(got) == 6
    # Over both runs every url was asked as often as its answer says.
    assert {p.name: len(p.read_text()) for p in tmp_path.iterdir()} == {u: a[0] for u, a in got.items()}
    assert fetched(spark, service, log) == got
    assert sum(len(p.read_text()) for p in tmp_path.iterdir()) == sum(a[0] for a in got.values())


def test_saved_pages_hold_a_row_for_a_timeout(spark):
    from forgelake.sources import fetch

    def late(url):
        raise TimeoutError("made up")

    requests = spark.createDataFrame([(1, "/orgs/a/repos")], "parent_id bigint, path string")
    for ask in (fetch.fetch_pages, fetch.fetch_objects):
        assert [(r.page, r.status, r.body) for r in ask(requests, late, "https://api.test", requests_per_hour=10**9).collect()] == [(1, None, None)]


# Made-up texts that CSV files easily lose.
TEXTS = [None, "", "\\N", "\\", "\\\\N", " a ", 'say "hi", \\"', "one\ntwo\r\nthree", "\r", "a,b", "\t"]


def account(number, name, **values):
    row = dict.fromkeys(f.name for f in schemas.ACCOUNTS.fields) | {"id": number, "login": "l", "name": name} | values
    return tuple(row.values())


def _with_time(schema):
    from pyspark.sql import types as T

    return T.StructType([*schema.fields, T.StructField("fetched_at", T.TimestampType())])
