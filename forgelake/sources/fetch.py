"""Fetching API pages and objects.

Requests are a DataFrame ``(parent_id, path)``; responses are rows
``(parent_id, url, page, status, body, fetched_at)``, the shape every
extractor reads.  Two ways produce them:

* ``fetch_pages`` / ``fetch_objects`` call the live service from the
  executors (``mapInPandas``), each task with its share of the hourly rate
  budget.  Paging is sequential per parent: pages 1, 2, ... while a page is
  a full array.  Save the result as a table before reading it twice, since
  every action would fetch again.
* ``replay_pages`` / ``replay_objects`` answer the same requests from saved
  responses with joins, applying the same paging rule, so a load can be
  rerun exactly and offline.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from ..functions.columns import PAGE_SIZE, url_path
from ..operators.reports import organizations
from ..operators.rows import latest_per_key, newest_row_per_id
from .responses import fetch_order

RESPONSE_SCHEMA = "parent_id BIGINT, url STRING, page INT, status INT, body STRING, fetched_at TIMESTAMP"

# A transport takes an absolute URL and returns (status, body).
Transport = Callable[[str], tuple]


def page_requests(accounts: DataFrame, repositories: DataFrame) -> DataFrame:
    """Paged endpoints of every organization and every repository it owns: (parent_id, endpoint, path)."""
    orgs = newest_row_per_id(organizations(accounts)).filter(F.col("login").isNotNull())
    org_paths = orgs.select(
        F.col("id").alias("parent_id"),
        F.explode(F.array(F.lit("members"), F.lit("repos"))).alias("endpoint"),
        "login",
    ).select("parent_id", "endpoint", F.format_string("/orgs/%s/%s", "login", "endpoint").alias("path"))
    owners = orgs.select(F.col("id").alias("organization_id"), "login")
    repos = newest_row_per_id(repositories).filter(F.col("name").isNotNull()).join(owners, "organization_id")
    repo_paths = repos.select(
        F.col("id").alias("parent_id"),
        F.explode(F.array(F.lit("commits"), F.lit("tags"), F.lit("contributors"))).alias("endpoint"),
        "login", "name",
    ).select("parent_id", "endpoint", F.format_string("/repos/%s/%s/%s", "login", "name", "endpoint").alias("path"))
    return org_paths.unionByName(repo_paths)


def object_requests(accounts: DataFrame, repositories: DataFrame, licenses: DataFrame) -> DataFrame:
    """Single-object endpoints, one per distinct key: (parent_id, endpoint, path)."""
    users = accounts.filter(F.col("login").isNotNull()).select(
        F.col("id").alias("parent_id"), F.lit("user").alias("endpoint"),
        F.concat(F.lit("/users/"), "login").alias("path"),
    )
    owners = newest_row_per_id(organizations(accounts)).select(F.col("id").alias("organization_id"), "login")
    repos = newest_row_per_id(repositories).filter(F.col("name").isNotNull()).join(owners, "organization_id")
    repo_paths = repos.select(
        F.col("id").alias("parent_id"),
        F.explode(F.array(F.lit("repo"), F.lit("languages"))).alias("endpoint"),
        "login", "name",
    ).select(
        "parent_id", "endpoint",
        F.when(F.col("endpoint") == "repo", F.format_string("/repos/%s/%s", "login", "name"))
        .otherwise(F.format_string("/repos/%s/%s/languages", "login", "name")).alias("path"),
    )
    keys = licenses.filter(F.col("key").isNotNull()).select(
        F.lit(None).cast("bigint").alias("parent_id"), F.lit("license").alias("endpoint"),
        F.concat(F.lit("/licenses/"), "key").alias("path"),
    )
    requests = users.unionByName(repo_paths).unionByName(keys)
    return latest_per_key(requests, ["endpoint", "path"], (F.col("parent_id"),))


# Answers from saved responses.

def _saved(responses: DataFrame) -> DataFrame:
    return responses.withColumn("path_key", F.lower(url_path("url")))


def replay_objects(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The latest saved fetch of each requested object; status NULL when never fetched."""
    latest = latest_per_key(_saved(responses).select("path_key", "url", "page", "status", "body", "fetched_at"),
                            ["path_key"], fetch_order())
    asked = requests.withColumn("path_key", F.lower("path"))
    return asked.join(latest, "path_key", "left").select(
        "parent_id", F.coalesce("url", "path").alias("url"), F.coalesce("page", F.lit(1)).alias("page"),
        "status", "body", "fetched_at",
    )


def replay_pages(requests: DataFrame, responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """What the paging loop would fetch for each request, answered from saved pages.

    The loop reads page 1, 2, ... and goes on only after a successful, full
    page.  Per request: ``k`` is the first saved page that ends the loop (not
    status 200, not an array, or fewer than ``page_size`` items) and ``g``
    the first page never saved; pages ``1 .. min(k, g)`` are fetched, and a
    page ``g <= k`` appears with status NULL.  Aggregates and an anti join
    only, so a parent with very many pages is never gathered in one row.
    """
    asked = requests.withColumn("path_key", F.lower("path"))
    saved = _saved(responses).select("path_key", "url", "page", "status", "body", "fetched_at")
    pages = latest_per_key(saved.join(asked.select("path_key").distinct(), "path_key", "left_semi"),
                           ["path_key", "page"], fetch_order())
    pages = pages.filter(F.col("page") >= 1).withColumn(
        "full", (F.col("status") == 200) & (F.json_array_length("body") == page_size)
    )
    numbers = pages.select("path_key", "page")
    after = numbers.select("path_key", (F.col("page") - 1).alias("page"))
    starts = numbers.unionByName(asked.select("path_key", F.lit(0).alias("page")).distinct())
    gaps = (
        starts.join(after, ["path_key", "page"], "left_anti")
        .groupBy("path_key").agg(F.min(F.col("page") + 1).alias("g"))
    )
    ends = pages.groupBy("path_key").agg(F.min(F.when(~F.col("full"), F.col("page"))).alias("k"))
    limits = gaps.join(ends, "path_key", "left").select(
        "path_key", "g", F.least(F.coalesce("k", F.col("g")), F.col("g")).alias("last")
    )
    fetched = pages.join(limits, "path_key").filter(F.col("page") <= F.col("last"))
    missing = limits.filter(F.col("g") <= F.col("last")).select(
        "path_key", F.col("g").alias("page"),
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("string").alias("body"), F.lit(None).cast("timestamp").alias("fetched_at"),
    )
    answered = fetched.select("path_key", "page", "url", "status", "body", "fetched_at").unionByName(missing)
    return asked.join(answered, "path_key").select(
        "parent_id", F.coalesce("url", "path").alias("url"), "page", "status", "body", "fetched_at"
    )


# Live fetching.

class HttpTransport:
    """GET over HTTPS with the standard library; the token comes from an environment variable."""

    def __init__(self, token_env: str = "FORGE_API_TOKEN", timeout: float = 30.0):
        self.token_env = token_env
        self.timeout = timeout

    def __call__(self, url: str) -> tuple:
        import urllib.error
        import urllib.request

        headers = {"Accept": "application/json"}
        token = os.environ.get(self.token_env)
        if token:
            headers["Authorization"] = f"Bearer {token}"
        request = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")


class _Budget:
    """Spaces calls so one task stays within its share of the hourly quota."""

    def __init__(self, per_hour: float):
        self.gap = 3600.0 / per_hour if per_hour > 0 else 0.0
        self.next = 0.0

    def wait(self) -> None:
        now = time.monotonic()
        if now < self.next:
            time.sleep(self.next - now)
        self.next = max(now, self.next) + self.gap


def _ask(get: Transport, url: str) -> tuple:
    """Status and body of an answer; both None if the network failed or timed out."""
    try:
        return get(url)
    except OSError:
        return None, None


def _items(body) -> int | None:
    try:
        parsed = json.loads(body)
    except (TypeError, ValueError):
        return None
    return len(parsed) if isinstance(parsed, list) else None


def _page_fetcher(get: Transport, base_url: str, page_size: int, max_pages: int | None, per_task_hourly: float):
    import datetime as dt

    import pandas as pd

    def run(batches):
        budget = _Budget(per_task_hourly)
        for batch in batches:
            out = []
            for parent, path in zip(batch["parent_id"], batch["path"]):
                page = 1
                while max_pages is None or page <= max_pages:
                    url = f"{base_url.rstrip('/')}{path}?per_page={page_size}&page={page}"
                    budget.wait()
                    status, body = _ask(get, url)
                    out.append((parent, url, page, status, body, dt.datetime.now(dt.timezone.utc)))
                    if status != 200 or _items(body) != page_size:
                        break
                    page += 1
            yield pd.DataFrame(out, columns=["parent_id", "url", "page", "status", "body", "fetched_at"])

    return run


def fetch_pages(requests: DataFrame, get: Transport, base_url: str, page_size: int = PAGE_SIZE,
                max_pages: int | None = None, tasks: int = 4, requests_per_hour: float = 5000) -> DataFrame:
    """Fetch every page of each request from the live service, on the executors.

    ``tasks`` parallel tasks share ``requests_per_hour``; the pages of one
    parent are fetched in order inside one task.
    """
    spread = requests.select("parent_id", "path").repartition(tasks, "parent_id")
    ship_package(spread.sparkSession)
    return spread.mapInPandas(
        _page_fetcher(get, base_url, page_size, max_pages, requests_per_hour / max(tasks, 1)), RESPONSE_SCHEMA
    )


def _object_fetcher(get: Transport, base_url: str, per_task_hourly: float):
    import datetime as dt

    import pandas as pd

    def run(batches):
        budget = _Budget(per_task_hourly)
        for batch in batches:
            out = []
            for parent, path in zip(batch["parent_id"], batch["path"]):
                url = f"{base_url.rstrip('/')}{path}"
                budget.wait()
                status, body = _ask(get, url)
                out.append((parent, url, 1, status, body, dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame(out, columns=["parent_id", "url", "page", "status", "body", "fetched_at"])

    return run


def fetch_objects(requests: DataFrame, get: Transport, base_url: str, tasks: int = 4,
                  requests_per_hour: float = 5000) -> DataFrame:
    """Fetch one object per distinct requested path from the live service."""
    distinct = requests.select("parent_id", "path").dropDuplicates(["path"]).repartition(tasks, "path")
    ship_package(distinct.sparkSession)
    return distinct.mapInPandas(_object_fetcher(get, base_url, requests_per_hour / max(tasks, 1)), RESPONSE_SCHEMA)


def fetch_urls(requests: DataFrame, get: Transport, tasks: int = 4, requests_per_hour: float = 5000) -> DataFrame:
    """(url, status, body) for each ``url``; a request without an answer has a NULL status."""
    import pandas as pd

    def run(batches):
        budget = _Budget(requests_per_hour / max(tasks, 1))
        for batch in batches:
            for url in batch["url"]:
                budget.wait()
                status, body = _ask(get, url)
                yield pd.DataFrame({"url": [url], "status": pd.array([status], dtype="Int32"), "body": [body]})

    ship_package(requests.sparkSession)
    return requests.select("url").repartition(tasks, "url").mapInPandas(run, "url STRING, status INT, body STRING")
