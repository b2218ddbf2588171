"""The historical load: seeds to organizations, members, licenses,
repositories, languages, commits and tags.

Each load has two halves.  ``plan_*`` is a pure function of DataFrames that
returns the rows the load would append (and what it rejects); it runs no
action, so Catalyst optimises it together with whatever consumes it.
``run_*`` materialises the plan before the first write, then appends through
a ``TableStore`` in the required order (accounts before the rows that
reference them).  Saved API responses stand in for the fetches: a load never
calls the network, so a rerun is exact and adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators import extract, incremental, reports
from ..operators.rows import first_per_key, latest_per_key, new_rows
from ..session import materialize
from ..sources.tables import TableStore

ACCOUNT_COLUMNS = [f.name for f in schemas.ACCOUNTS.fields]
LICENSE_COLUMNS = [f.name for f in schemas.LICENSES.fields]
REPOSITORY_COLUMNS = [f.name for f in schemas.REPOSITORIES.fields]
COMMIT_COLUMNS = [f.name for f in schemas.COMMITS.fields]


@dataclass
class LoadResult:
    """What one load appended per table, and the rows it rejected."""

    appended: dict[str, DataFrame]
    rejected: DataFrame | None = None


def _found_accounts(lookups: DataFrame) -> DataFrame:
    """Account rows of successful lookups, one per id (latest fetch wins)."""
    rows = lookups.filter("found").select(*ACCOUNT_COLUMNS, "fetched_at", "url")
    return latest_per_key(rows, "id", (F.col("fetched_at"), F.col("url"))).select(*ACCOUNT_COLUMNS)


def _org_targets(accounts: DataFrame) -> DataFrame:
    """Organization accounts (id, lower-cased login), one row per pair."""
    return (
        reports.organizations(accounts).filter(F.col("id").isNotNull())
        .select("id", F.lower("login").alias("login")).distinct()
    )


# Organizations.

def plan_organizations(seeds: DataFrame, accounts: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profiles of pending seeds from their latest lookup, and the seeds whose lookup failed."""
    pending = incremental.pending_seeds(seeds, accounts).withColumnRenamed("login", "seed_key")
    lookups = extract.account_lookups(responses)
    matched = pending.join(lookups, pending.seed_key == lookups.login_key, "left")
    failed = matched.filter(~F.coalesce(F.col("found"), F.lit(False))).select(
        F.col("seed_key").alias("login"), "status", "fetched_at"
    )
    found = _found_accounts(matched.filter("found"))
    return new_rows(found, accounts, ["id"]), failed


def run_organizations(store: TableStore, seeds: DataFrame, responses: DataFrame) -> LoadResult:
    rows, failed = plan_organizations(seeds, store["accounts"], responses)
    added = store.append("accounts", rows)
    return LoadResult({"accounts": added}, failed)


# Licenses.

def plan_licenses(licenses: DataFrame, responses: DataFrame) -> DataFrame:
    """Licenses of the index that are not stored yet, from their successful lookups."""
    wanted = extract.extract_license_keys(responses)
    missing = wanted.join(licenses.select("key").filter(F.col("key").isNotNull()), "key", "left_anti")
    lookups = extract.license_lookups(responses).filter("found")
    rows = missing.join(lookups, missing.key == lookups.path_key).select(*[lookups[c] for c in LICENSE_COLUMNS])
    return new_rows(rows, licenses, ["key"])


def run_licenses(store: TableStore, responses: DataFrame) -> LoadResult:
    added = store.append("licenses", plan_licenses(store["licenses"], responses))
    return LoadResult({"licenses": added})


def plan_missing_licenses(keys: DataFrame, licenses: DataFrame, responses: DataFrame) -> DataFrame:
    """License rows for used ``keys`` (column ``license_key``) the license table lacks."""
    missing = keys.select(F.col("license_key").alias("key")).filter(F.col("key").isNotNull()).distinct()
    missing = missing.join(licenses.select("key").filter(F.col("key").isNotNull()), "key", "left_anti")
    lookups = extract.license_lookups(responses).filter("found")
    rows = missing.join(lookups, missing.key == lookups.path_key).select(*[lookups[c] for c in LICENSE_COLUMNS])
    return new_rows(rows, licenses, ["key"])


# Members.

def plan_members(seeds: DataFrame, accounts: DataFrame, members: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Memberships of tracked organizations without stored members, and the member accounts to add first.

    Only organizations whose member page set is complete are loaded; a
    member counts when its account is stored or its lookup succeeds.
    """
    seed_keys = incremental.seed_organizations(seeds)
    orgs = _org_targets(accounts).join(seed_keys, "login", "left_semi")
    with_members = members.select(F.col("organization_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    targets = orgs.join(with_members, "id", "left_anti")
    pages = extract.complete_page_items(responses, "org_members", schemas.MEMBER_ITEM, targets)
    pages = pages.join(targets, (pages.owner_id == targets.id) & (pages.login == targets.login), "left_semi")
    items = extract.member_rows(pages).select("organization_id", "user_id", "login")
    stored = accounts.select(F.col("id").alias("user_id")).filter(F.col("user_id").isNotNull()).distinct()
    lookups = extract.account_lookups(responses)
    found = lookups.filter("found").select("login_key", *ACCOUNT_COLUMNS, "fetched_at", "url")
    status = (
        items.join(stored.withColumn("stored", F.lit(True)), "user_id", "left")
        .join(found.select("login_key").distinct().withColumn("looked_up", F.lit(True)),
              F.lower(items.login) == F.col("login_key"), "left")
    )
    resolved = status.filter(F.coalesce("stored", F.lit(False)) | F.coalesce("looked_up", F.lit(False)))
    memberships = resolved.select("organization_id", "user_id").distinct()
    needed = resolved.filter(~F.coalesce("stored", F.lit(False))).select(F.lower("login").alias("login_key")).distinct()
    new_accounts = new_rows(_found_accounts(found.join(needed, "login_key", "left_semi").withColumn("found", F.lit(True))),
                            accounts, ["id"])
    return memberships, new_accounts


def run_members(store: TableStore, seeds: DataFrame, responses: DataFrame) -> LoadResult:
    memberships, new_accounts = plan_members(seeds, store["accounts"], store["org_members"], responses)
    memberships = materialize(memberships)
    added_accounts = store.append("accounts", new_accounts)
    added = store.append("org_members", memberships)
    return LoadResult({"accounts": added_accounts, "org_members": added})


# Repositories.

def plan_repositories(accounts: DataFrame, repositories: DataFrame, licenses: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repositories of organizations that have none yet, and the licenses they need first."""
    owning = repositories.select(F.col("organization_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    targets = _org_targets(accounts).join(owning, "id", "left_anti")
    pages = extract.complete_page_items(responses, "org_repos", schemas.REPOSITORY_ITEM, targets)
    pages = pages.join(targets, (pages.owner_id == targets.id) & (pages.login == targets.login), "left_semi")
    items = extract.repository_rows(pages)
    first = first_per_key(items.drop("fetched_at"), "id", (F.col("page"), F.col("pos")))
    rows = new_rows(first.select(*REPOSITORY_COLUMNS), repositories, ["id"])
    needed = plan_missing_licenses(rows.select("license_key"), licenses, responses)
    return rows, needed


def run_repositories(store: TableStore, responses: DataFrame) -> LoadResult:
    rows, needed = plan_repositories(store["accounts"], store["repositories"], store["licenses"], responses)
    rows = materialize(rows)
    added_licenses = store.append("licenses", needed)
    added = store.append("repositories", rows)
    return LoadResult({"licenses": added_licenses, "repositories": added})


# Languages.

def plan_languages(accounts: DataFrame, repositories: DataFrame, languages: DataFrame, responses: DataFrame) -> DataFrame:
    """Languages of owned repositories that have no language rows yet."""
    owned = incremental.owned_repositories(repositories, accounts).select("id").distinct()
    targets = owned.join(
        languages.select(F.col("repository_id").alias("id")).filter(F.col("id").isNotNull()).distinct(),
        "id", "left_anti",
    )
    fetches = extract.language_entries(responses)
    fetches = fetches.join(targets, fetches.repository_id == targets.id, "left_semi")
    return extract.languages_of(fetches).dropDuplicates(["repository_id", "language"])


def run_languages(store: TableStore, responses: DataFrame) -> LoadResult:
    rows = plan_languages(store["accounts"], store["repositories"], store["repo_languages"], responses)
    return LoadResult({"repo_languages": store.append("repo_languages", rows)})


# Commits.

def resolve_commit_authors(items: DataFrame, accounts: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split commit items into resolved ones, unresolved ones (with a reason),
    and the looked-up author accounts that must be appended first."""
    unknown = incremental.unknown_author_pairs(items, accounts, responses)
    flagged = incremental.resolved_author_rows(items, unknown)
    resolved = flagged.filter("resolved").drop("resolved")
    dropped = flagged.filter(~F.col("resolved")).drop("resolved").withColumn("reason", F.lit("author_unresolved"))
    new_accounts = new_rows(_found_accounts(unknown), accounts, ["id"])
    return resolved, dropped, new_accounts


def plan_commits(accounts: DataFrame, repositories: DataFrame, commits: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Full history of owned repositories without commits: (commits, new author accounts, dropped commits)."""
    owned = incremental.owned_repositories(repositories, accounts).select("id").distinct()
    with_commits = commits.select(F.col("repository_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    targets = owned.join(with_commits, "id", "left_anti")
    pages = extract.complete_page_items(responses, "commits", schemas.COMMIT_ITEM, targets)
    items = extract.commit_rows(pages)
    resolved, dropped, new_accounts = resolve_commit_authors(items, accounts, responses)
    rows = latest_per_key(resolved.drop("url", "author_login"), ["repository_id", "sha"], extract.item_order())
    rows = new_rows(rows.select(*COMMIT_COLUMNS), commits, ["repository_id", "sha"])
    return rows, new_accounts, dropped.select(*COMMIT_COLUMNS, "author_login", "reason")


def run_commits(store: TableStore, responses: DataFrame) -> LoadResult:
    rows, new_accounts, dropped = plan_commits(store["accounts"], store["repositories"], store["commits"], responses)
    rows = materialize(rows)
    added_accounts = store.append("accounts", new_accounts)
    added = store.append("commits", rows)
    return LoadResult({"accounts": added_accounts, "commits": added}, dropped)


# Tags.

def tags_from_pages(pages: DataFrame, tags: DataFrame) -> DataFrame:
    """New (commit_sha, name) pairs of tag page items; the smallest repository's zipball URL wins."""
    items = extract.tag_rows(pages)
    ordered = (F.col("repository_id"), -F.unix_micros("fetched_at"), -F.col("page"), -F.col("pos"))
    pairs = first_per_key(
        items.select("commit_sha", "name", "zipball_url", "repository_id", "fetched_at", "page", "pos"),
        ["commit_sha", "name"], ordered,
    ).select("commit_sha", "name", "zipball_url")
    return new_rows(pairs, tags, ["commit_sha", "name"])


def plan_tags(accounts: DataFrame, repositories: DataFrame, tags: DataFrame, responses: DataFrame) -> DataFrame:
    """New tags of all owned repositories, keyed by commit and tag name."""
    owned = incremental.owned_repositories(repositories, accounts).select("id").distinct()
    pages = extract.complete_page_items(responses, "tags", schemas.TAG_ITEM, owned)
    return tags_from_pages(pages, tags)


def run_tags(store: TableStore, responses: DataFrame) -> LoadResult:
    rows = plan_tags(store["accounts"], store["repositories"], store["repo_tags"], responses)
    return LoadResult({"repo_tags": store.append("repo_tags", rows)})


# Contributors.

def run_rebuild_contributors(store: TableStore) -> DataFrame:
    """Replace ``repo_contributors`` with commit rows per repository and author."""
    rows = reports.contributions(store["commits"])
    store.replace("repo_contributors", rows)
    return store["repo_contributors"]


# The whole initial load.

LOADED_TABLES = ("accounts", "org_members", "licenses", "repositories", "repo_languages", "commits", "repo_tags")


def run_historical_load(store: TableStore, seeds: DataFrame, responses: DataFrame) -> DataFrame:
    """Run every load in dependency order; rows appended per table.

    Organizations before members; organizations and licenses before
    repositories; repositories before languages, commits and tags.  Each
    step reads the tables as the steps before it left them.
    """
    results = [
        run_organizations(store, seeds, responses),
        run_members(store, seeds, responses),
        run_licenses(store, responses),
        run_repositories(store, responses),
        run_languages(store, responses),
        run_commits(store, responses),
        run_tags(store, responses),
    ]
    return appended_summary(store, results, LOADED_TABLES)


def appended_summary(store: TableStore, results: list[LoadResult], tables) -> DataFrame:
    """One row per table: rows appended over all results (0 if none)."""
    spark = next(iter(results[0].appended.values())).sparkSession
    counts = [
        df.select(F.lit(name).alias("table_name"))
        for result in results for name, df in result.appended.items()
    ]
    zeros = spark.createDataFrame([(t,) for t in tables], "table_name string")
    appended = counts[0]
    for df in counts[1:]:
        appended = appended.unionByName(df)
    per_table = appended.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_added"))
    return zeros.join(per_table, "table_name", "left").select(
        "table_name", F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added")
    )


__all__ = [
    "LoadResult", "plan_organizations", "plan_licenses", "plan_members", "plan_repositories",
    "plan_languages", "plan_commits", "plan_tags", "run_organizations", "run_licenses",
    "run_members", "run_repositories", "run_languages", "run_commits", "run_tags",
    "run_rebuild_contributors", "run_historical_load",
]


# Reference SQL for DuckDB over views named after the tables, written from
# the load rules with window functions and DuckDB's JSON functions.
_PATHS_SQL = """
  SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
         CASE WHEN json_valid(body) THEN json_type(body) END AS kind
  FROM api_responses
"""

_ACCOUNT_TYPE = (
    '{"id": "BIGINT", "login": "VARCHAR", "html_url": "VARCHAR", "type": "VARCHAR", "name": "VARCHAR", '
    '"blog": "VARCHAR", "location": "VARCHAR", "email": "VARCHAR", "public_repos": "INTEGER", '
    '"followers": "INTEGER", "following": "INTEGER", "created_at": "VARCHAR", "updated_at": "VARCHAR"}'
)

INGEST_ORGANIZATIONS_SQL = f"""
WITH seeds AS (
  SELECT DISTINCT lower(regexp_replace(login, '^\\s+|\\s+$', '', 'g')) AS k FROM seed_orgs),
pending AS (
  SELECT k FROM seeds
  WHERE k <> '' AND k NOT IN (SELECT lower(login) FROM accounts WHERE type = 'Organization' AND login IS NOT NULL)),
lk AS (
  SELECT *, lower(regexp_extract(path, '^/users/([^/]+)$', 1)) AS login_key,
         row_number() OVER (PARTITION BY lower(regexp_extract(path, '^/users/([^/]+)$', 1))
                            ORDER BY fetched_at DESC, page DESC) AS rn
  FROM ({_PATHS_SQL}) WHERE regexp_full_match(path, '/users/[^/]+')),
found AS (
  SELECT fetched_at, json_transform(body, '{_ACCOUNT_TYPE}') AS b
  FROM lk JOIN pending ON pending.k = lk.login_key
  WHERE rn = 1 AND status = 200 AND kind = 'OBJECT'),
rows AS (
  SELECT b.id AS id, b.login AS login, b.html_url AS html_url, b.type AS type, b.name AS name, b.blog AS blog,
         b.location AS location, b.email AS email, b.public_repos AS public_repos, b.followers AS followers,
         b.following AS following, try_strptime(b.created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
         try_strptime(b.updated_at, '%Y-%m-%dT%H:%M:%SZ') AS updated_at,
         row_number() OVER (PARTITION BY b.id ORDER BY fetched_at DESC) AS rn
  FROM found WHERE b.id IS NOT NULL AND b.login IS NOT NULL)
SELECT * EXCLUDE (rn) FROM rows
WHERE rn = 1 AND id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
"""

INGEST_LICENSES_SQL = f"""
WITH idx AS (
  SELECT *, row_number() OVER (ORDER BY fetched_at DESC, page DESC) AS rn
  FROM ({_PATHS_SQL}) WHERE path = '/licenses'),
wanted AS (
  SELECT DISTINCT item.key AS key
  FROM (SELECT unnest(json_transform(body, '[{{"key": "VARCHAR"}}]')) AS item
        FROM idx WHERE rn = 1 AND status = 200 AND kind = 'ARRAY')
  WHERE item.key IS NOT NULL),
missing AS (SELECT key FROM wanted WHERE key NOT IN (SELECT key FROM licenses WHERE key IS NOT NULL)),
lk AS (
  SELECT *, regexp_extract(path, '^/licenses/([^/]+)$', 1) AS path_key,
         row_number() OVER (PARTITION BY regexp_extract(path, '^/licenses/([^/]+)$', 1)
                            ORDER BY fetched_at DESC, page DESC) AS rn
  FROM ({_PATHS_SQL}) WHERE regexp_full_match(path, '/licenses/[^/]+')),
got AS (
  SELECT json_transform(body, '{{"key": "VARCHAR", "name": "VARCHAR", "spdx_id": "VARCHAR",
    "html_url": "VARCHAR", "description": "VARCHAR", "implementation": "VARCHAR"}}') AS b
  FROM lk JOIN missing ON missing.key = lk.path_key
  WHERE rn = 1 AND status = 200 AND kind = 'OBJECT')
SELECT DISTINCT b.key AS key, b.name AS name, b.spdx_id AS spdx_id, b.html_url AS html_url,
       b.description AS description, b.implementation AS implementation
FROM got
WHERE b.key IS NOT NULL AND b.key NOT IN (SELECT key FROM licenses WHERE key IS NOT NULL)
"""

INGEST_LANGUAGES_SQL = f"""
WITH targets AS (
  SELECT DISTINCT id FROM repositories
  WHERE id IS NOT NULL
    AND organization_id IN (SELECT id FROM accounts WHERE type = 'Organization' AND id IS NOT NULL)
    AND id NOT IN (SELECT repository_id FROM repo_languages WHERE repository_id IS NOT NULL)),
f AS (
  SELECT *, row_number() OVER (PARTITION BY repository_id ORDER BY fetched_at DESC, page DESC) AS rn
  FROM ({_PATHS_SQL})
  WHERE regexp_matches(path, '/repos/[^/]+/[^/]+/languages$') AND repository_id IN (SELECT id FROM targets))
SELECT repository_id, e.key AS language, CAST(e.value AS BIGINT) AS used_count
FROM (SELECT repository_id, unnest(map_entries(json_transform(body, '"MAP(VARCHAR, BIGINT)"'))) AS e
      FROM f WHERE rn = 1 AND status = 200 AND kind = 'OBJECT')
"""


def _complete_pages_sql(path_pattern: str) -> str:
    """CTEs ``l`` (latest fetch of each (parent, page)) and ``done`` (complete
    parents with their last page ``k``) for paged paths matching the pattern."""
    return f"""
  q AS (
    SELECT *, regexp_extract(url, '^([^?#]*)', 1) AS base_url FROM ({_PATHS_SQL})
    WHERE regexp_full_match(path, '{path_pattern}')),
  l AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY base_url, page ORDER BY fetched_at DESC) AS rn FROM q)
    WHERE rn = 1),
  pg AS (SELECT *, CASE WHEN kind = 'ARRAY' THEN json_array_length(body) END AS items FROM l),
  ends AS (SELECT base_url, min(page) FILTER (WHERE items < 100) AS k FROM pg GROUP BY 1),
  done AS (
    SELECT e.base_url, e.k FROM ends e
    WHERE e.k IS NOT NULL AND e.k = (
      SELECT count(DISTINCT p.page) FROM pg p
      WHERE p.base_url = e.base_url AND p.page BETWEEN 1 AND e.k AND p.status = 200 AND p.items IS NOT NULL
        AND (p.page = e.k OR p.items = 100)))
"""


INGEST_TAGS_SQL = "WITH " + _complete_pages_sql("/repos/[^/]+/[^/]+/tags") + """,
  owned AS (
    SELECT DISTINCT id FROM repositories
    WHERE id IS NOT NULL
      AND organization_id IN (SELECT id FROM accounts WHERE type = 'Organization' AND id IS NOT NULL)),
  ok AS (
    SELECT l.repository_id, l.fetched_at, l.page,
           json_transform(l.body, '[{"name": "VARCHAR", "zipball_url": "VARCHAR", "commit": {"sha": "VARCHAR"}}]') AS it
    FROM l JOIN done ON done.base_url = l.base_url
    WHERE l.page BETWEEN 1 AND done.k AND l.repository_id IN (SELECT id FROM owned)),
  i AS (SELECT repository_id, fetched_at, page, pos, it[pos] AS item FROM ok, generate_series(1, len(it)) AS g(pos)),
  pairs AS (
    SELECT item.commit.sha AS commit_sha, item.name AS name, item.zipball_url AS zipball_url,
           row_number() OVER (PARTITION BY item.commit.sha, item.name
                              ORDER BY repository_id ASC, fetched_at DESC, page DESC, pos DESC) AS rn
    FROM i WHERE item.name IS NOT NULL AND item.commit.sha IS NOT NULL)
SELECT commit_sha, name, zipball_url FROM pairs p
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM repo_tags t WHERE t.commit_sha = p.commit_sha AND t.name = p.name)
"""

INGEST_COMMITS_SQL = "WITH " + _complete_pages_sql("/repos/[^/]+/[^/]+/commits") + "," + incremental.LOOKUPS_SQL + """,
  targets AS (
    SELECT DISTINCT id FROM repositories
    WHERE id IS NOT NULL
      AND organization_id IN (SELECT id FROM accounts WHERE type = 'Organization' AND id IS NOT NULL)
      AND id NOT IN (SELECT repository_id FROM commits WHERE repository_id IS NOT NULL)),
  ok AS (
    SELECT l.repository_id, l.fetched_at, l.page, json_transform(l.body, '""" + extract.COMMIT_ITEM_TYPE + """') AS it
    FROM l JOIN done ON done.base_url = l.base_url
    WHERE l.page BETWEEN 1 AND done.k AND l.repository_id IN (SELECT id FROM targets)),
  i AS (SELECT repository_id, fetched_at, page, pos, it[pos] AS item FROM ok, generate_series(1, len(it)) AS g(pos)),
  resolved AS (
    SELECT item.sha AS sha, try_strptime(item.commit.author.date, '%Y-%m-%dT%H:%M:%SZ') AS date,
           item.commit.message AS message, item.commit.comment_count AS comment_count, item.html_url AS html_url,
           item.author.id AS author_id, repository_id,
           row_number() OVER (PARTITION BY repository_id, item.sha ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
    FROM i
    WHERE item.author.id IS NOT NULL
      AND (item.author.id IN (SELECT id FROM accounts WHERE id IS NOT NULL)
           OR coalesce(lower(item.author.login) IN (SELECT login_key FROM found), FALSE)))
SELECT sha, date, message, comment_count, html_url, author_id, repository_id FROM resolved
WHERE rn = 1 AND sha IS NOT NULL
"""

_ORG_TARGETS_SQL = """
    SELECT DISTINCT id, lower(login) AS login FROM accounts
    WHERE type = 'Organization' AND id IS NOT NULL AND login IS NOT NULL
"""

INGEST_REPOSITORIES_SQL = "WITH " + _complete_pages_sql("/orgs/[^/]+/repos") + f""",
  targets AS (
    SELECT * FROM ({_ORG_TARGETS_SQL})
    WHERE id NOT IN (SELECT organization_id FROM repositories WHERE organization_id IS NOT NULL)),
  ok AS (
    SELECT l.owner_id, l.page, json_transform(l.body, '""" + extract.REPOSITORY_ITEM_TYPE + """') AS it
    FROM l JOIN done ON done.base_url = l.base_url
    JOIN targets t ON t.id = l.owner_id AND t.login = lower(regexp_extract(l.path, '^/orgs/([^/]+)/repos$', 1))
    WHERE l.page BETWEEN 1 AND done.k),
  i AS (SELECT owner_id, page, pos, it[pos] AS item FROM ok, generate_series(1, len(it)) AS g(pos)),
  rows AS (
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
           row_number() OVER (PARTITION BY item.id ORDER BY page ASC, pos ASC) AS rn
    FROM i WHERE item.id IS NOT NULL)
SELECT * EXCLUDE (rn) FROM rows
WHERE rn = 1 AND id NOT IN (SELECT id FROM repositories WHERE id IS NOT NULL)
"""

INGEST_MEMBERS_SQL = "WITH " + _complete_pages_sql("/orgs/[^/]+/members") + "," + incremental.LOOKUPS_SQL + f""",
  seeds AS (SELECT DISTINCT lower(regexp_replace(login, '^\\s+|\\s+$', '', 'g')) AS k FROM seed_orgs),
  targets AS (
    SELECT * FROM ({_ORG_TARGETS_SQL})
    WHERE login IN (SELECT k FROM seeds WHERE k <> '')
      AND id NOT IN (SELECT organization_id FROM org_members WHERE organization_id IS NOT NULL)),
  ok AS (
    SELECT l.owner_id, json_transform(l.body, '[{{"id": "BIGINT", "login": "VARCHAR"}}]') AS it
    FROM l JOIN done ON done.base_url = l.base_url
    JOIN targets t ON t.id = l.owner_id AND t.login = lower(regexp_extract(l.path, '^/orgs/([^/]+)/members$', 1))
    WHERE l.page BETWEEN 1 AND done.k),
  i AS (SELECT owner_id, it[pos] AS item FROM ok, generate_series(1, len(it)) AS g(pos))
SELECT DISTINCT owner_id AS organization_id, item.id AS user_id FROM i
WHERE item.id IS NOT NULL AND item.login IS NOT NULL
  AND (item.id IN (SELECT id FROM accounts WHERE id IS NOT NULL)
       OR coalesce(lower(item.login) IN (SELECT login_key FROM found), FALSE))
"""
