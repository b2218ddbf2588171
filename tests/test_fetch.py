"""Fetching: the live paging loop with a stub transport, and its replay from saved responses."""

import datetime as dt
import json
import sys

from pyspark import cloudpickle

from forgelake import schemas
from forgelake.sources import fetch

# The stub service below runs inside Spark's Python workers, which cannot
# import this test module; ship its code with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE = "https://api.test"


class StubService:
    """A made-up paged service: each path serves a fixed number of items;
    one path fails on page 2."""

    sizes = {"/orgs/zero/repos": 0, "/orgs/n99/repos": 99, "/orgs/n100/repos": 100, "/orgs/n101/repos": 101,
             "/orgs/n200/repos": 200, "/orgs/broken/repos": 250}

    def __call__(self, url):
        path, query = url[len(BASE):].split("?")
        page = int(dict(p.split("=") for p in query.split("&"))["page"])
        if path == "/orgs/broken/repos" and page == 2:
            return 502, json.dumps({"message": "Bad gateway"})
        total = self.sizes[path]
        first = (page - 1) * 100
        items = [{"id": i} for i in range(first, min(first + 100, total))]
        return 200, json.dumps(items)


def test_live_paging_reads_until_a_short_or_failed_page(spark):
    paths = list(StubService.sizes)
    requests = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "parent_id bigint, path string")
    got = fetch.fetch_pages(requests, StubService(), BASE, tasks=2, requests_per_hour=10**9).collect()
    pages = {}
    for r in got:
        pages.setdefault(r.url.split("?")[0][len(BASE):], []).append((r.page, r.status, len(json.loads(r.body))
                                                                     if r.status == 200 else None))
    assert sorted(pages["/orgs/zero/repos"]) == [(1, 200, 0)]
    assert sorted(pages["/orgs/n99/repos"]) == [(1, 200, 99)]
    assert sorted(pages["/orgs/n100/repos"]) == [(1, 200, 100), (2, 200, 0)]
    assert sorted(pages["/orgs/n101/repos"]) == [(1, 200, 100), (2, 200, 1)]
    assert sorted(pages["/orgs/n200/repos"]) == [(1, 200, 100), (2, 200, 100), (3, 200, 0)]
    assert sorted(pages["/orgs/broken/repos"]) == [(1, 200, 100), (2, 502, None)]


def test_objects_fetched_once_per_path(spark):
    calls = []

    def get(url):
        calls.append(url)
        return 200, "{}"

    requests = spark.createDataFrame([(1, "/users/a"), (2, "/users/a"), (3, "/users/b")],
                                     "parent_id bigint, path string")
    got = fetch.fetch_objects(requests, get, BASE, tasks=1, requests_per_hour=10**9).collect()
    assert sorted(r.url for r in got) == [BASE + "/users/a", BASE + "/users/b"]


def test_replay_follows_the_same_paging_rule(spark):
    t = dt.datetime(2024, 6, 1)
    service = StubService()
    saved = []
    for path, total in StubService.sizes.items():
        for page in range(1, total // 100 + 3):
            status, body = service(f"{BASE}{path}?per_page=100&page={page}")
            saved.append((1, None, f"{BASE}{path}?per_page=100&page={page}", page, status, body, t))
    # A page fetched twice: only the later fetch counts.
    saved.append((1, None, f"{BASE}/orgs/n99/repos?per_page=100&page=1", 1, 502, "{}", t - dt.timedelta(hours=1)))
    responses = spark.createDataFrame(saved, schemas.API_RESPONSES)
    requests = spark.createDataFrame([(i, p) for i, p in enumerate([*StubService.sizes, "/orgs/never/repos"])],
                                     "parent_id bigint, path string")
    got = fetch.replay_pages(requests, responses).collect()
    pages = {}
    for r in got:
        key = (r.url.split("?")[0][len(BASE):] if r.url.startswith(BASE) else r.url)
        pages.setdefault(key, []).append((r.page, r.status))
    assert sorted(pages["/orgs/zero/repos"]) == [(1, 200)]
    assert sorted(pages["/orgs/n99/repos"]) == [(1, 200)]
    assert sorted(pages["/orgs/n100/repos"]) == [(1, 200), (2, 200)]
    assert sorted(pages["/orgs/n200/repos"]) == [(1, 200), (2, 200), (3, 200)]
    assert sorted(pages["/orgs/broken/repos"]) == [(1, 200), (2, 502)]
    assert pages["/orgs/never/repos"] == [(1, None)]
