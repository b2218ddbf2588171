"""Extraction: saved API responses and listing pages into typed rows.

Bodies are decoded with ``from_json`` against schemas that list only the
fields a job reads, and pages are flattened with ``posexplode``, all where
the responses are read.  Which fetch of a URL counts (the latest) is
decided from fetch keys alone (``latest_rows``), so raw bodies never cross
a shuffle; the only shuffled data are keys and parsed fields.  Picking one
row per output key is an aggregate that combines map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import (
    PAGE_SIZE,
    is_json_object,
    license_key_of,
    parse_api_instant,
    url_base,
)
from ..functions.html import listing_rows
from ..session import ship_package
from ..sources.responses import PAGED_ENDPOINTS, classify, endpoint, latest_page_items, latest_rows, ok_object
from .rows import latest_per_key

PAGED = tuple(PAGED_ENDPOINTS)

ACCOUNT_COLUMNS = [f.name for f in schemas.ACCOUNTS.fields]
REPOSITORY_COLUMNS = [f.name for f in schemas.REPOSITORIES.fields]
COMMIT_COLUMNS = [f.name for f in schemas.COMMITS.fields]
LICENSE_COLUMNS = [f.name for f in schemas.LICENSES.fields]


def item_order():
    """Order of items of one key: latest fetch, then higher page, then later position."""
    return (F.col("fetched_at"), F.col("page"), F.col("pos"))


def _parsed_objects(responses: DataFrame, keys, schema, extra=()) -> DataFrame:
    """The latest fetch of each key, with its body parsed as ``b`` when it is a
    successful JSON object (NULL otherwise)."""
    cols = list(dict.fromkeys([*keys, "url", "owner_id", "repository_id", "status", "fetched_at", *extra]))
    body = F.from_json("body", schema)

    def narrow(tagged: DataFrame) -> DataFrame:
        ok = (F.col("status") == 200) & is_json_object("body")
        return tagged.select(*cols, "_order", F.when(ok, body).alias("b"))

    return latest_rows(responses, keys, narrow)


# Single objects.

def account_lookups(responses: DataFrame) -> DataFrame:
    """The latest fetch of each ``/users/{login}`` key (login case ignored), parsed.

    Columns: ``login_key``, ``found``, the fetch's ``url``, ``status``,
    ``fetched_at``, ``owner_id`` and the 13 account columns (NULL when the
    lookup failed).
    """
    users = endpoint(responses, "user").withColumnRenamed("login", "login_key")
    parsed = _parsed_objects(users, ["login_key"], schemas.ACCOUNT_ITEM)
    found = F.coalesce(F.col("b.id").isNotNull() & F.col("b.login").isNotNull(), F.lit(False))
    return parsed.select(
        "login_key", found.alias("found"), "url", "status", "fetched_at", "owner_id",
        *[_account_field(c, found) for c in ACCOUNT_COLUMNS],
    )


def _account_field(name: str, found):
    value = F.col(f"b.{name}")
    if name in ("created_at", "updated_at"):
        value = parse_api_instant(value)
    return F.when(found, value).alias(name)


def extract_accounts(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Account rows from ``/users/{login}`` lookups, and the failed lookups.

    The latest fetch of each URL counts; it succeeds with status 200 and a
    JSON object holding ``id`` and ``login``.  One row per id, the latest
    fetch winning.
    """
    parsed = _parsed_objects(endpoint(responses, "user"), ["url"], schemas.ACCOUNT_ITEM)
    ok = F.coalesce(F.col("b.id").isNotNull() & F.col("b.login").isNotNull(), F.lit(False))
    rows = parsed.filter(ok).select(
        "fetched_at", "url",
        *[(parse_api_instant(F.col(f"b.{c}")) if c in ("created_at", "updated_at") else F.col(f"b.{c}")).alias(c)
          for c in ACCOUNT_COLUMNS],
    )
    accounts = latest_per_key(rows, "id", (F.col("fetched_at"), F.col("url"))).select(*ACCOUNT_COLUMNS)
    failed = parsed.filter(~ok).select("url", "owner_id", "status", "fetched_at")
    return accounts, failed


def account_fetches(responses: DataFrame) -> DataFrame:
    """The account row of every successful ``/users/{login}`` fetch, older ones too, with ``fetched_at``."""
    parsed = endpoint(responses, "user").where(ok_object()).select("fetched_at", F.from_json("body", schemas.ACCOUNT_ITEM).alias("b"))
    found = F.col("b.id").isNotNull() & F.col("b.login").isNotNull()
    return parsed.where(found).select("fetched_at", *[_account_field(c, found) for c in ACCOUNT_COLUMNS])


def extract_licenses(responses: DataFrame) -> DataFrame:
    """License rows from ``/licenses/{key}`` objects; one per key, latest fetch winning."""
    parsed = _parsed_objects(endpoint(responses, "license"), ["url"], schemas.LICENSE_ITEM)
    rows = parsed.filter(F.col("b.key").isNotNull()).select(
        "fetched_at", "url", *[F.col(f"b.{c}").alias(c) for c in LICENSE_COLUMNS]
    )
    return latest_per_key(rows, "key", (F.col("fetched_at"), F.col("url"))).select(*LICENSE_COLUMNS)


def license_lookups(responses: DataFrame) -> DataFrame:
    """The latest ``/licenses/{key}`` fetch of each key in the path (exact case), parsed."""
    parsed = _parsed_objects(endpoint(responses, "license"), ["segment"], schemas.LICENSE_ITEM)
    return parsed.select(
        F.col("segment").alias("path_key"),
        F.coalesce(F.col("b.key").isNotNull(), F.lit(False)).alias("found"),
        *[F.col(f"b.{c}").alias(c) for c in LICENSE_COLUMNS],
    )


def extract_license_keys(responses: DataFrame) -> DataFrame:
    """Distinct keys of the latest fetch of the ``/licenses`` index."""
    items = latest_page_items(endpoint(responses, "license_index"), schemas.LICENSE_INDEX_ITEM, keys=("path",))
    return items.select(F.col("item.key").alias("key")).filter(F.col("key").isNotNull()).distinct()


def language_entries(responses: DataFrame) -> DataFrame:
    """The latest ``.../languages`` fetch of each repository: ``repository_id``,
    ``status`` and its ``entries`` (NULL unless the body is an object of counts)."""
    entries = F.from_json("body", schemas.LANGUAGES_OBJECT)

    def narrow(tagged: DataFrame) -> DataFrame:
        return tagged.select("repository_id", "status", "_order", entries.alias("entries"))

    fetches = endpoint(responses, "languages").filter(F.col("repository_id").isNotNull())
    return latest_rows(fetches, ["repository_id"], narrow)


def languages_of(fetches: DataFrame) -> DataFrame:
    """Unpivot successful language fetches: one row per repository and language."""
    return (
        fetches.filter(F.col("status") == 200)
        .select("repository_id", F.explode("entries").alias("language", "used_count"))
        .select("repository_id", "language", F.col("used_count").cast("bigint"))
    )


def extract_languages(responses: DataFrame) -> DataFrame:
    """Languages per repository from the latest languages fetch of each repository."""
    return languages_of(language_entries(responses)).dropDuplicates(["repository_id", "language"])


# Paged arrays.

def member_rows(items: DataFrame) -> DataFrame:
    """Members (non-NULL id and login) of member page items."""
    return (
        items.filter(F.col("item.id").isNotNull() & F.col("item.login").isNotNull())
        .select(
            F.col("owner_id").alias("organization_id"),
            F.col("item.id").alias("user_id"),
            F.col("item.login").alias("login"),
            "fetched_at", "page", "pos",
        )
    )


def member_items(responses: DataFrame) -> DataFrame:
    """Members of the latest fetch of each members page."""
    return member_rows(latest_page_items(endpoint(responses, "org_members"), schemas.MEMBER_ITEM))


def extract_members(responses: DataFrame) -> DataFrame:
    """Distinct (organization, member) pairs; login from the latest fetch holding the pair."""
    return latest_per_key(member_items(responses), ["organization_id", "user_id"], item_order()).select(
        "organization_id", "user_id", "login"
    )


def repository_row(item, organization_id) -> list:
    """Repository columns from a parsed repository payload struct."""
    out = []
    for name in REPOSITORY_COLUMNS:
        if name == "organization_id":
            value = organization_id
        elif name == "license_key":
            value = license_key_of(item.getField("license"))
        elif name in ("created_at", "updated_at", "pushed_at"):
            value = parse_api_instant(item.getField(name))
        else:
            value = item.getField(name)
        out.append(value.alias(name))
    return out


def repository_rows(items: DataFrame) -> DataFrame:
    """Repository rows (non-NULL id) of repository page items, with fetch order columns."""
    return items.filter(F.col("item.id").isNotNull()).select(
        *repository_row(F.col("item"), F.col("owner_id")), "fetched_at", "page", "pos"
    )


def extract_repositories(responses: DataFrame) -> DataFrame:
    """Repository rows of ``/orgs/{org}/repos`` pages; one per id, latest fetch then higher page winning."""
    items = latest_page_items(endpoint(responses, "org_repos"), schemas.REPOSITORY_ITEM)
    return latest_per_key(repository_rows(items), "id", item_order()).select(*REPOSITORY_COLUMNS)


def commit_rows(items: DataFrame) -> DataFrame:
    """Commit rows linked to an author id, from commit page items."""
    return items.filter(F.col("item.author.id").isNotNull()).select(
        F.col("item.sha").alias("sha"),
        parse_api_instant(F.col("item.commit.author.date")).alias("date"),
        F.col("item.commit.message").alias("message"),
        F.col("item.commit.comment_count").alias("comment_count"),
        F.col("item.html_url").alias("html_url"),
        F.col("item.author.id").alias("author_id"),
        "repository_id",
        F.col("item.author.login").alias("author_login"),
        "fetched_at", "page", "pos",
    )


def commit_items(responses: DataFrame) -> DataFrame:
    """Commit rows of the latest fetch of every commit page."""
    return commit_rows(latest_page_items(endpoint(responses, "commits"), schemas.COMMIT_ITEM))


def extract_commits(responses: DataFrame) -> DataFrame:
    """Commit rows from commit pages; one per (repository_id, sha), latest fetch winning."""
    return latest_per_key(commit_items(responses), ["repository_id", "sha"], item_order()).select(
        *COMMIT_COLUMNS, "author_login"
    )


def tag_rows(items: DataFrame) -> DataFrame:
    """Tag rows (non-NULL name and commit sha) from tag page items."""
    return items.filter(F.col("item.name").isNotNull() & F.col("item.commit.sha").isNotNull()).select(
        "repository_id",
        F.col("item.commit.sha").alias("commit_sha"),
        F.col("item.name").alias("name"),
        F.col("item.zipball_url").alias("zipball_url"),
        "fetched_at", "page", "pos",
    )


def extract_tags(responses: DataFrame) -> DataFrame:
    """Tags per repository; one row per (repository_id, commit_sha, name)."""
    items = tag_rows(latest_page_items(endpoint(responses, "tags"), schemas.TAG_ITEM))
    return latest_per_key(items, ["repository_id", "commit_sha", "name"], item_order()).select(
        "repository_id", "commit_sha", "name", "zipball_url"
    )


def extract_contributors(responses: DataFrame) -> DataFrame:
    """Contribution counts as the service reports them, per repository and contributor."""
    items = latest_page_items(endpoint(responses, "contributors"), schemas.CONTRIBUTOR_ITEM)
    rows = items.filter(F.col("item.id").isNotNull()).select(
        "repository_id",
        F.col("item.id").alias("contributor_id"),
        F.col("item.contributions").alias("contributions"),
        "fetched_at", "page", "pos",
    )
    return latest_per_key(rows, ["repository_id", "contributor_id"], item_order()).select(
        "repository_id", "contributor_id", "contributions"
    )


# Status of lookups and page sets.

def failed_lookups(responses: DataFrame) -> DataFrame:
    """Single-object lookups whose latest fetch failed."""
    required = {"user": ("id", "login"), "license": ("key",), "repo": ("id",), "languages": ()}
    has_fields = None
    for name, fields in required.items():
        test = F.lit(True)
        for field in fields:
            test = test & F.get_json_object("body", f"$.{field}").isNotNull()
        has_fields = (F.when(F.col("endpoint") == name, test) if has_fields is None
                      else has_fields.when(F.col("endpoint") == name, test))
    ok = F.coalesce((F.col("status") == 200) & is_json_object("body") & has_fields, F.lit(False))

    def narrow(tagged: DataFrame) -> DataFrame:
        return tagged.select("url", "owner_id", "repository_id", "status", "fetched_at", "_order", ok.alias("ok"))

    latest = latest_rows(classify(responses, required), ["url"], narrow)
    return latest.filter(~F.col("ok")).drop("ok")


def _labelled(responses: DataFrame, names, by_id: bool = False) -> DataFrame:
    """Paged responses of ``names`` in one scan, with the short endpoint name and ``base_url``.

    With ``by_id``, ``base_url`` holds the parent's id instead, where there is
    one, so the pages of a renamed parent stay together.
    """
    short = F.col("endpoint")
    for name, segment in PAGED_ENDPOINTS.items():
        short = F.when(F.col("endpoint") == name, F.lit(segment)).otherwise(short)
    labelled = classify(responses, names).withColumn("endpoint", short)
    url = url_base("url")
    parent = F.when(F.col("endpoint").isin("members", "repos"), F.col("owner_id")).otherwise(F.col("repository_id"))
    return labelled.withColumn("base_url", F.coalesce(parent.cast("string"), url) if by_id else url)


def latest_pages(responses: DataFrame, names=PAGED, by_id: bool = False) -> DataFrame:
    """The latest fetch of every (parent, page) of the paged endpoints ``names``, without bodies.

    A parent is its URL without the query (``base_url``); ``items`` is the
    number of items when the body is a JSON array, else NULL.
    """
    def narrow(tagged: DataFrame) -> DataFrame:
        return tagged.select(
            "base_url", "page", "endpoint", "owner_id", "repository_id", "status", "fetched_at", "_order",
            F.json_array_length("body").alias("items"),
        )

    return latest_rows(_labelled(responses, names, by_id), ["base_url", "page"], narrow)


def page_set_status(pages: DataFrame) -> DataFrame:
    """Whether each parent's page set is complete, from ``latest_pages`` rows.

    ``k`` is the smallest page that is a JSON array of fewer than a full page
    of items; the set is complete when pages 1..k are all status 200 arrays
    and those before ``k`` are full.  Equivalently: page ``k`` has status
    200, no page before it breaks the run (anything but a full status-200
    array), and no page number before it is missing.  The first missing
    page comes from an anti join keyed by (parent, page) and the rest from
    per-parent aggregates, so a parent with a huge number of pages is
    spread over many tasks and never sent to one as a whole.
    """
    short = F.col("items") < PAGE_SIZE
    full = (F.col("status") == 200) & (F.col("items") == PAGE_SIZE)
    numbered = pages.filter(F.col("page") >= 1)
    ends = pages.groupBy("base_url").agg(
        F.min(F.when(short, F.col("page"))).alias("k"),
        F.min_by(F.struct("status", "items"), F.when(short, F.col("page"))).alias("at_k"),
        F.min(F.when((F.col("page") >= 1) & ~short & ~full, F.col("page"))).alias("broken"),
        F.count_distinct("page").cast("int").alias("pages"),
        F.max_by(F.struct("endpoint", "owner_id", "repository_id"), F.struct("fetched_at", "page")).alias("last"),
    )
    present = numbered.select("base_url", "page")
    starts = present.unionByName(ends.select("base_url", F.lit(0).alias("page")))
    followed = present.select("base_url", (F.col("page") - 1).alias("page"))
    gaps = (
        starts.join(followed, ["base_url", "page"], "left_anti")
        .groupBy("base_url").agg(F.min(F.col("page") + 1).alias("missing"))
    )
    status = ends.join(gaps, "base_url", "left")
    complete = F.coalesce(
        F.col("k").isNotNull()
        & (F.col("at_k.status") == 200)
        & (F.col("broken").isNull() | (F.col("broken") > F.col("k")))
        & (F.col("missing") > F.col("k")),
        F.lit(False),
    )
    total = (F.col("k") - 1) * PAGE_SIZE + F.col("at_k.items")
    return status.select(
        "base_url",
        F.col("last.endpoint").alias("endpoint"),
        F.col("last.owner_id").alias("owner_id"),
        F.col("last.repository_id").alias("repository_id"),
        "pages",
        F.when(complete, total.cast("bigint")).alias("items"),
        complete.alias("complete"),
        "k",
    )


def page_sets(responses: DataFrame) -> DataFrame:
    """Completeness of every paged parent's page set."""
    return page_set_status(latest_pages(responses)).drop("k")


def complete_page_items(responses: DataFrame, name: str, item_schema, parents: DataFrame | None = None) -> DataFrame:
    """Items of pages 1..k (latest fetches) of the parents of endpoint ``name``
    whose page set is complete, by the parent's id; each row keeps the path's
    lower-cased ``login`` so callers can match parents.

    ``parents`` (id) are the owners or repositories that the caller wants.
    Pages of others are left out before any are parsed or grouped."""
    if parents is not None:
        parent = "owner_id" if name.startswith("org_") else "repository_id"
        responses = responses.join(parents.select(F.col("id").alias(parent)), parent, "left_semi").select(*responses.columns)
    done = page_set_status(latest_pages(responses, (name,), by_id=True)).filter("complete")
    # One row per page to load, so the join below is keyed by (parent, page).
    wanted = done.select("base_url", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("page"))
    items = latest_page_items(
        _labelled(responses, (name,), by_id=True), item_schema, keys=("base_url", "page"),
        keep=("owner_id", "repository_id", "url", "page", "fetched_at", "login"),
    )
    return items.join(wanted, ["base_url", "page"], "left_semi")


# Listing web pages.

LISTING_ENTRY_SCHEMA = (
    "organization_id BIGINT, fetched_at TIMESTAMP, position INT, repository STRING, datetime_text STRING"
)


def extract_listing(pages: DataFrame) -> DataFrame:
    """Entries of successful listing pages: one row per (organization_id, fetched_at, position).

    Parsing is per page and needs no shuffle; a page stored twice collapses
    in the final one-row-per-key aggregate.
    """
    ship_package(pages.sparkSession)
    entries = (
        pages.filter(F.col("status") == 200)
        .select("organization_id", "fetched_at", "body")
        .mapInPandas(listing_rows, LISTING_ENTRY_SCHEMA)
        .select(
            "organization_id", "fetched_at", "position", "repository",
            parse_api_instant("datetime_text").alias("datetime_updated"),
        )
    )
    keys = ["organization_id", "fetched_at", "position"]
    return latest_per_key(entries, keys, (F.col("repository"), F.col("datetime_updated")))


__all__ = [
    "account_lookups", "extract_accounts", "extract_licenses", "license_lookups", "extract_license_keys",
    "language_entries", "languages_of", "extract_languages", "member_items", "member_rows", "extract_members",
    "repository_row", "repository_rows", "extract_repositories", "commit_rows", "commit_items",
    "extract_commits", "tag_rows", "extract_tags", "extract_contributors", "failed_lookups", "latest_pages",
    "page_set_status", "page_sets", "complete_page_items", "extract_listing", "is_json_object",
]


# Reference SQL for DuckDB over a view named ``api_responses``, written from
# the extraction rules with window functions and DuckDB's JSON functions.
RESPONSE_PATHS_SQL = """
  SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
         CASE WHEN json_valid(body) THEN json_type(body) END AS kind
  FROM api_responses
"""


def latest_items_sql(path_pattern: str, item_type: str) -> str:
    """CTEs ``l``, ``ok`` and ``i``: items of the latest successful array fetch of each URL whose path matches."""
    return f"""
  l AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page DESC) AS rn
    FROM ({RESPONSE_PATHS_SQL}) WHERE regexp_full_match(path, '{path_pattern}')),
  ok AS (
    SELECT owner_id, repository_id, fetched_at, page, json_transform(body, '{item_type}') AS items
    FROM l WHERE rn = 1 AND status = 200 AND kind = 'ARRAY'),
  i AS (
    SELECT owner_id, repository_id, fetched_at, page, pos, items[pos] AS item
    FROM ok, generate_series(1, len(items)) AS g(pos))
"""


EXTRACT_LANGUAGES_SQL = f"""
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY repository_id ORDER BY fetched_at DESC, page DESC) AS rn
  FROM ({RESPONSE_PATHS_SQL}) WHERE regexp_matches(path, '/repos/[^/]+/[^/]+/languages$') AND repository_id IS NOT NULL)
SELECT repository_id, e.key AS language, CAST(e.value AS BIGINT) AS used_count
FROM (SELECT repository_id, unnest(map_entries(json_transform(body, '"MAP(VARCHAR, BIGINT)"'))) AS e
      FROM f WHERE rn = 1 AND status = 200 AND kind = 'OBJECT')
"""

EXTRACT_TAGS_SQL = "WITH " + latest_items_sql(
    "/repos/[^/]+/[^/]+/tags", '[{"name": "VARCHAR", "zipball_url": "VARCHAR", "commit": {"sha": "VARCHAR"}}]'
) + """
SELECT repository_id, commit_sha, name, zipball_url FROM (
  SELECT repository_id, item.commit.sha AS commit_sha, item.name AS name, item.zipball_url AS zipball_url,
         row_number() OVER (PARTITION BY repository_id, item.commit.sha, item.name
                            ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
  FROM i WHERE item.name IS NOT NULL AND item.commit.sha IS NOT NULL)
WHERE rn = 1
"""

EXTRACT_CONTRIBUTORS_SQL = "WITH " + latest_items_sql(
    "/repos/[^/]+/[^/]+/contributors", '[{"id": "BIGINT", "contributions": "BIGINT"}]'
) + """
SELECT repository_id, contributor_id, contributions FROM (
  SELECT repository_id, item.id AS contributor_id, item.contributions AS contributions,
         row_number() OVER (PARTITION BY repository_id, item.id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
  FROM i WHERE item.id IS NOT NULL)
WHERE rn = 1
"""

EXTRACT_MEMBERS_SQL = "WITH " + latest_items_sql(
    "/orgs/[^/]+/members", '[{"id": "BIGINT", "login": "VARCHAR"}]'
) + """
SELECT organization_id, user_id, login FROM (
  SELECT owner_id AS organization_id, item.id AS user_id, item.login AS login,
         row_number() OVER (PARTITION BY owner_id, item.id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
  FROM i WHERE item.id IS NOT NULL AND item.login IS NOT NULL)
WHERE rn = 1
"""

EXTRACT_LICENSE_KEYS_SQL = f"""
WITH l AS (
  SELECT *, row_number() OVER (ORDER BY fetched_at DESC, page DESC) AS rn
  FROM ({RESPONSE_PATHS_SQL}) WHERE path = '/licenses')
SELECT DISTINCT item.key AS key
FROM (SELECT unnest(json_transform(body, '[{{"key": "VARCHAR"}}]')) AS item
      FROM l WHERE rn = 1 AND status = 200 AND kind = 'ARRAY')
WHERE item.key IS NOT NULL
"""

COMMIT_ITEM_TYPE = (
    '[{"sha": "VARCHAR", "html_url": "VARCHAR", "commit": {"author": {"date": "VARCHAR"}, '
    '"message": "VARCHAR", "comment_count": "INTEGER"}, "author": {"id": "BIGINT", "login": "VARCHAR"}}]'
)

EXTRACT_COMMITS_SQL = "WITH " + latest_items_sql("/repos/[^/]+/[^/]+/commits", COMMIT_ITEM_TYPE) + """
SELECT sha, date, message, comment_count, html_url, author_id, repository_id, author_login FROM (
  SELECT item.sha AS sha, try_strptime(item.commit.author.date, '%Y-%m-%dT%H:%M:%SZ') AS date,
         item.commit.message AS message, item.commit.comment_count AS comment_count, item.html_url AS html_url,
         item.author.id AS author_id, repository_id, item.author.login AS author_login,
         row_number() OVER (PARTITION BY repository_id, item.sha ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
  FROM i WHERE item.author.id IS NOT NULL)
WHERE rn = 1
"""

REPOSITORY_ITEM_TYPE = (
    '[{"id": "BIGINT", "name": "VARCHAR", "full_name": "VARCHAR", "html_url": "VARCHAR", "description": "VARCHAR", '
    '"created_at": "VARCHAR", "updated_at": "VARCHAR", "pushed_at": "VARCHAR", "homepage": "VARCHAR", '
    '"size": "INTEGER", "stargazers_count": "INTEGER", "watchers_count": "INTEGER", "forks_count": "INTEGER", '
    '"open_issues_count": "INTEGER", "license": {"key": "VARCHAR"}}]'
)

EXTRACT_REPOSITORIES_SQL = "WITH " + latest_items_sql("/orgs/[^/]+/repos", REPOSITORY_ITEM_TYPE) + """
SELECT id, name, full_name, html_url, description, created_at, updated_at, pushed_at, homepage, size,
       stargazers_count, watchers_count, forks_count, open_issues_count, license_key, organization_id FROM (
  SELECT item.id AS id, item.name AS name, item.full_name AS full_name, item.html_url AS html_url,
         item.description AS description,
         try_strptime(item.created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
         try_strptime(item.updated_at, '%Y-%m-%dT%H:%M:%SZ') AS updated_at,
         try_strptime(item.pushed_at, '%Y-%m-%dT%H:%M:%SZ') AS pushed_at,
         item.homepage AS homepage, item.size AS size, item.stargazers_count AS stargazers_count,
         item.watchers_count AS watchers_count, item.forks_count AS forks_count,
         item.open_issues_count AS open_issues_count,
         CASE WHEN item.license.key = 'other' THEN NULL ELSE item.license.key END AS license_key,
         owner_id AS organization_id,
         row_number() OVER (PARTITION BY item.id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
  FROM i WHERE item.id IS NOT NULL)
WHERE rn = 1
"""

EXTRACT_ACCOUNTS_SQL = f"""
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page DESC) AS rn
  FROM ({RESPONSE_PATHS_SQL}) WHERE regexp_full_match(path, '/users/[^/]+')),
a AS (
  SELECT url, fetched_at, json_transform(body, '{{"id": "BIGINT", "login": "VARCHAR", "html_url": "VARCHAR",
    "type": "VARCHAR", "name": "VARCHAR", "blog": "VARCHAR", "location": "VARCHAR", "email": "VARCHAR",
    "public_repos": "INTEGER", "followers": "INTEGER", "following": "INTEGER", "created_at": "VARCHAR",
    "updated_at": "VARCHAR"}}') AS b
  FROM l WHERE rn = 1 AND status = 200 AND kind = 'OBJECT')
SELECT id, login, html_url, type, name, blog, location, email, public_repos, followers, following,
       created_at, updated_at FROM (
  SELECT b.id AS id, b.login AS login, b.html_url AS html_url, b.type AS type, b.name AS name, b.blog AS blog,
         b.location AS location, b.email AS email, b.public_repos AS public_repos, b.followers AS followers,
         b.following AS following, try_strptime(b.created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
         try_strptime(b.updated_at, '%Y-%m-%dT%H:%M:%SZ') AS updated_at,
         row_number() OVER (PARTITION BY b.id ORDER BY fetched_at DESC, url DESC) AS rn2
  FROM a WHERE b.id IS NOT NULL AND b.login IS NOT NULL)
WHERE rn2 = 1
"""

EXTRACT_LICENSES_SQL = f"""
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page DESC) AS rn
  FROM ({RESPONSE_PATHS_SQL}) WHERE regexp_full_match(path, '/licenses/[^/]+')),
a AS (
  SELECT url, fetched_at, json_transform(body, '{{"key": "VARCHAR", "name": "VARCHAR", "spdx_id": "VARCHAR",
    "html_url": "VARCHAR", "description": "VARCHAR", "implementation": "VARCHAR"}}') AS b
  FROM l WHERE rn = 1 AND status = 200 AND kind = 'OBJECT')
SELECT key, name, spdx_id, html_url, description, implementation FROM (
  SELECT b.key AS key, b.name AS name, b.spdx_id AS spdx_id, b.html_url AS html_url,
         b.description AS description, b.implementation AS implementation,
         row_number() OVER (PARTITION BY b.key ORDER BY fetched_at DESC, url DESC) AS rn2
  FROM a WHERE b.key IS NOT NULL)
WHERE rn2 = 1
"""

FAILED_LOOKUPS_SQL = f"""
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(path, '/users/[^/]+') THEN 'user'
         WHEN regexp_full_match(path, '/licenses/[^/]+') THEN 'license'
         WHEN regexp_full_match(path, '/repos/[^/]+/[^/]+') THEN 'repo'
         WHEN regexp_full_match(path, '/repos/[^/]+/[^/]+/languages') THEN 'languages' END AS endpoint
  FROM ({RESPONSE_PATHS_SQL})),
l AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page DESC) AS rn
  FROM p WHERE endpoint IS NOT NULL)
SELECT url, owner_id, repository_id, status, fetched_at FROM l
WHERE rn = 1 AND NOT (
  status = 200 AND kind IS NOT DISTINCT FROM 'OBJECT'
  AND CASE endpoint
        WHEN 'user' THEN json_extract_string(body, '$.id') IS NOT NULL AND json_extract_string(body, '$.login') IS NOT NULL
        WHEN 'license' THEN json_extract_string(body, '$.key') IS NOT NULL
        WHEN 'repo' THEN json_extract_string(body, '$.id') IS NOT NULL
        ELSE TRUE END)
"""

COMPLETE_PAGE_SETS_SQL = f"""
WITH q AS (
  SELECT *, regexp_extract(url, '^([^?#]*)', 1) AS base_url,
    CASE WHEN regexp_full_match(path, '/orgs/[^/]+/members') THEN 'members'
         WHEN regexp_full_match(path, '/orgs/[^/]+/repos') THEN 'repos'
         WHEN regexp_full_match(path, '/repos/[^/]+/[^/]+/commits') THEN 'commits'
         WHEN regexp_full_match(path, '/repos/[^/]+/[^/]+/tags') THEN 'tags'
         WHEN regexp_full_match(path, '/repos/[^/]+/[^/]+/contributors') THEN 'contributors' END AS endpoint
  FROM ({RESPONSE_PATHS_SQL})),
l AS (
  SELECT *, row_number() OVER (PARTITION BY base_url, page ORDER BY fetched_at DESC) AS rn
  FROM q WHERE endpoint IS NOT NULL),
pages AS (
  SELECT base_url, page, endpoint, owner_id, repository_id, status, fetched_at,
         CASE WHEN kind = 'ARRAY' THEN json_array_length(body) END AS items
  FROM l WHERE rn = 1),
last AS (
  SELECT base_url, endpoint, owner_id, repository_id FROM (
    SELECT *, row_number() OVER (PARTITION BY base_url ORDER BY fetched_at DESC, page DESC) AS rn FROM pages)
  WHERE rn = 1),
ends AS (
  SELECT base_url, count(DISTINCT page) AS pages, min(page) FILTER (WHERE items < 100) AS k FROM pages GROUP BY 1),
good AS (
  SELECT e.base_url, count(DISTINCT p.page) AS good_pages, sum(p.items) AS good_items
  FROM ends e JOIN pages p ON p.base_url = e.base_url
  WHERE p.page BETWEEN 1 AND e.k AND p.status = 200 AND p.items IS NOT NULL AND (p.page = e.k OR p.items = 100)
  GROUP BY 1)
SELECT e.base_url, last.endpoint, last.owner_id, last.repository_id, CAST(e.pages AS INTEGER) AS pages,
       CASE WHEN e.k IS NOT NULL AND coalesce(g.good_pages, 0) = e.k THEN CAST(g.good_items AS BIGINT) END AS items,
       coalesce(e.k IS NOT NULL AND coalesce(g.good_pages, 0) = e.k, FALSE) AS complete
FROM ends e JOIN last ON last.base_url = e.base_url LEFT JOIN good g ON g.base_url = e.base_url
"""
