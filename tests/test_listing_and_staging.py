"""Listing page parsing and the CSV staging area, on small made-up inputs."""

import datetime as dt

from forgelake import schemas
from forgelake.operators import extract

# Made-up listing markup covering extra class tokens, both attribute orders,
# nested markup and entities in names, a nested li and a missing time.
PAGE = """
<ul>
  <li class="Box-row wide">
    <a href="/acme/core" class="bold d-inline-block"> core </a>
    <relative-time datetime="2024-01-02T03:04:05Z" class="no-wrap">Jan 2</relative-time>
  </li>
  <li class="d-flex Box-row"><a class="d-inline-block Link" href="/acme/x">
      <span>web</span>&#45;app
    </a><relative-time class="text-small no-wrap" datetime="2024-01-03T00:00:00Z">x</relative-time></li>
  <li class="Box-row"><a class="d-inline-block">no-time</a></li>
  <li class="other"><a class="d-inline-block">not-an-entry</a></li>
  <li class="Box-row"><a class="d-inline-block">outer</a>
    <ul><li class="Box-row"><a class="d-inline-block">inner</a>
      <relative-time class="no-wrap" datetime="2024-01-04T00:00:00Z"></relative-time></li></ul>
  </li>
  <li class="Box-rows"><a class="d-inline-block">lookalike</a></li>
</ul>
"""


def test_extract_listing_skips_failed_and_repeated_pages(spark):
    fetched = dt.datetime(2024, 1, 5, 12)
    pages = spark.createDataFrame([
        (1, "/orgs/acme/repositories", 200, PAGE, fetched),
        (1, "/orgs/acme/repositories", 200, PAGE, fetched),
        (1, "/orgs/acme/repositories", 429, PAGE, dt.datetime(2024, 1, 5, 13)),
    ], schemas.LISTING_PAGES)
    rows = extract.extract_listing(pages).orderBy("position").collect()
    assert [(r.position, r.repository) for r in rows] == [
        (1, "core"), (2, "web-app"), (3, "no-time"), (4, "outer"), (5, "inner"),
    ]
    assert rows[0].datetime_updated == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert rows[2].datetime_updated is None


# Made-up commit messages with every character the CSV format must protect.
MESSAGES = [
    "plain", "two\nlines", "crlf\r\nline", "lone\rcr", 'a "quoted" word', "comma, inside", "back\\slash",
    "  padded  ", "", None, "tail newline\n", "\n", "non-Latin 日本 é", "NA", "0", "trailing \\",
]


def test_ship_package_keeps_executor_python_working(spark):
    from forgelake.session import ship_package

    ship_package(spark)
    pages = spark.createDataFrame([(1, "/orgs/acme/repositories", 200, PAGE, dt.datetime(2024, 1, 5))],
                                  schemas.LISTING_PAGES)
    assert extract.extract_listing(pages).count() == 5
