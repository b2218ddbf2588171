"""What a load still has to do: pending parents, new rows, unknown keys.

Every "not stored yet" test is an anti join, never a collected list.  The
stored side is first reduced to its distinct keys (a partial aggregate that
shrinks a large table before the shuffle), and NULL keys are handled
explicitly: a NULL incoming key is rejected, a NULL stored key matches
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    INTEGER_SHAPE,
    SHA_SHAPE,
    login_key,
    parse_staged_instant,
    staged_text,
    strip_space,
)
from . import extract
from .reports import organizations
from .rows import latest_per_key, multiset_minus, new_rows, newest_row_per_id, not_null


def _keys(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Distinct non-NULL values of one column."""
    return df.select(F.col(col).alias(alias or col)).filter(F.col(alias or col).isNotNull()).distinct()


# Seeds and organizations.

def seed_organizations(seeds: DataFrame) -> DataFrame:
    """Distinct seed keys: login trimmed and lower-cased, empty keys dropped."""
    return seeds.select(login_key("login").alias("login")).filter(F.col("login") != "").distinct()


def lookup_accounts(seeds: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each seed, as typed, that is the display name of stored accounts, one of them."""
    named = accounts.join(seeds.select(F.col("login").alias("name")), "name", "left_semi")
    return named.select(*accounts.columns).dropDuplicates(["name"])


def pending_seeds(seeds: DataFrame, accounts: DataFrame) -> DataFrame:
    """Seed keys whose organization profile is not stored yet."""
    stored = organizations(accounts).select(F.lower("login").alias("login")).filter(F.col("login").isNotNull())
    return seed_organizations(seeds).join(stored.distinct(), "login", "left_anti")


def organization_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts of type exactly ``Organization``, all columns, repeats kept."""
    return organizations(accounts)


def owned_repositories(repositories: DataFrame, accounts: DataFrame) -> DataFrame:
    """Repositories owned by an organization account, with the owner's login."""
    owners = newest_row_per_id(organizations(accounts)).select(
        F.col("id").alias("organization_id"), F.col("login").alias("login")
    )
    return repositories.filter(F.col("id").isNotNull()).join(owners, "organization_id")


def repos_with_owner(repositories: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per owned repository id: id, name (newest row), login of the owning organization."""
    return newest_row_per_id(owned_repositories(repositories, accounts)).select("id", "name", "login")


def orgs_with_members(accounts: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct logins of organizations that already have stored members."""
    with_members = _keys(members, "organization_id", "id")
    return organizations(accounts).join(with_members, "id", "left_semi").select("login").distinct()


def orgs_without_repositories(accounts: DataFrame, repositories: DataFrame) -> DataFrame:
    """Organizations (id, login of the newest row) without any stored repository."""
    owning = _keys(repositories, "organization_id", "id")
    orgs = newest_row_per_id(organizations(accounts))
    return orgs.join(owning, "id", "left_anti").select("id", "login")


def repositories_without_languages(repositories: DataFrame, languages: DataFrame) -> DataFrame:
    """Distinct repository ids with no stored language row."""
    return _keys(repositories, "id").join(_keys(languages, "repository_id", "id"), "id", "left_anti")


def repos_without_commits(repositories: DataFrame, commits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Owned repositories (id, name, owner login) with no stored commit."""
    with_commits = _keys(commits, "repository_id", "id")
    return repos_with_owner(repositories, accounts).join(with_commits, "id", "left_anti")


def unknown_license_keys(repositories: DataFrame, licenses: DataFrame) -> DataFrame:
    """License keys used by repositories but missing from the license table."""
    used = (
        repositories.filter(F.col("license_key").isNotNull())
        .groupBy("license_key").agg(F.count_distinct("id").alias("number_of_repositories"))
    )
    return used.join(_keys(licenses, "key", "license_key"), "license_key", "left_anti")


def one_account_per_id(accounts: DataFrame) -> DataFrame:
    """One deterministic row per account id (newest ``updated_at``, then ``created_at``, then smallest URL)."""
    return newest_row_per_id(accounts).select(*accounts.columns)


# New rows from fetched pages.

def new_memberships(responses: DataFrame, members: DataFrame) -> DataFrame:
    """Fetched membership pairs minus stored ones, as multisets.

    Stored pairs are first narrowed to the pairs the batch holds, so the
    multiset difference never shuffles the whole stored table.
    """
    incoming = extract.member_items(responses).select("organization_id", "user_id")
    relevant = members.select("organization_id", "user_id").join(
        incoming.distinct(), ["organization_id", "user_id"], "left_semi"
    )
    return multiset_minus(incoming, relevant)


def incoming_commits(responses: DataFrame) -> DataFrame:
    """Commits as extracted from the latest commit pages, without the author login."""
    return extract.extract_commits(responses).drop("author_login")


def new_commits(responses: DataFrame, commits: DataFrame) -> DataFrame:
    """Fetched commits whose (repository_id, sha) is not stored yet."""
    return new_rows(incoming_commits(responses), commits, ["repository_id", "sha"])


def merged_repositories(repositories: DataFrame, responses: DataFrame) -> DataFrame:
    """The repositories table after an insert-if-absent load of fetched pages."""
    incoming = extract.extract_repositories(responses)
    return repositories.distinct().unionByName(new_rows(incoming, repositories, ["id"]))


def new_repositories(listing: DataFrame, repositories: DataFrame) -> DataFrame:
    """Repositories seen on listing pages that no stored repository of the same organization matches.

    Matching is on organization and case-folded name, so a name stored under
    another organization does not count as known.
    """
    entries = (
        listing.filter(F.col("repository").isNotNull() & (F.col("repository") != ""))
        .withColumn("name_key", F.lower("repository"))
    )
    seen = entries.groupBy("organization_id", "name_key").agg(
        F.max_by("repository", F.struct("fetched_at", "position")).alias("repository"),
        F.max("datetime_updated").alias("last_seen"),
    )
    stored = (
        repositories.filter(F.col("name").isNotNull())
        .select("organization_id", F.lower("name").alias("name_key")).distinct()
    )
    return seen.join(stored, ["organization_id", "name_key"], "left_anti").select(
        "organization_id", "repository", "last_seen"
    )


def author_status(items: DataFrame, accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Per author id of commit items: whether it is stored, its login, and whether its lookup succeeded.

    ``items`` are commit items with ``author_id``, ``author_login`` and fetch
    order columns.  The login is the one of the latest fetch holding the
    author; the lookup is the latest ``/users/{login}`` fetch, case ignored.
    """
    authors = latest_per_key(
        items.select("author_id", "author_login", "fetched_at", "page", "pos"),
        "author_id", extract.item_order(),
    ).select("author_id", F.col("author_login").alias("login"))
    stored = _keys(accounts, "id", "author_id").withColumn("stored", F.lit(True))
    lookups = extract.account_lookups(responses).select("login_key", "found")
    return (
        authors.join(stored, "author_id", "left")
        .join(lookups, F.lower(authors.login) == lookups.login_key, "left")
        .select(
            "author_id", "login",
            F.coalesce("stored", F.lit(False)).alias("stored"),
            F.coalesce("found", F.lit(False)).alias("found"),
        )
    )


def unknown_authors(responses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Commit authors with no stored account, and whether their lookup succeeded."""
    items = extract.commit_items(responses)
    return author_status(items, accounts, responses).filter(~F.col("stored")).select("author_id", "login", "found")


def unknown_author_pairs(items: DataFrame, accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct (author_id, author_login) of commit items without a stored account,
    each with its successful lookup (``found`` and the account's columns), if any.

    Authors are resolved here once each, so an author of a third of all commits
    costs one row.
    """
    pairs = items.select("author_id", F.lower("author_login").alias("author_key")).distinct()
    unknown = pairs.join(_keys(accounts, "id", "author_id"), "author_id", "left_anti")
    lookups = extract.account_lookups(responses).filter("found")
    return unknown.join(lookups, unknown.author_key == lookups.login_key, "left").withColumn("found", F.coalesce("found", F.lit(False)))


def resolved_author_rows(items: DataFrame, unknown: DataFrame) -> DataFrame:
    """Commit items with ``resolved``: whether their author is stored or looked up successfully.

    ``unknown`` comes from ``unknown_author_pairs``.  Only the few pairs without an
    account meet the items.
    """
    lost = unknown.filter(~F.col("found")).select(F.col("author_id").alias("_id"), F.col("author_key").alias("_key"), F.lit(True).alias("_lost")).distinct()
    same = F.col("author_id").eqNullSafe(F.col("_id")) & F.lower("author_login").eqNullSafe(F.col("_key"))
    return items.join(lost, same, "left").withColumn("resolved", F.col("_lost").isNull()).drop("_id", "_key", "_lost")


def unresolved_commits(responses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fetched commits whose author is neither stored nor successfully looked up."""
    commits = extract.extract_commits(responses)
    unresolved = resolved_author_rows(commits, unknown_author_pairs(commits, accounts, responses)).filter(~F.col("resolved"))
    return unresolved.select(*commits.columns)


def stale_repositories(repositories: DataFrame, accounts: DataFrame, activity: DataFrame, as_of, days: int) -> DataFrame:
    """Owned repositories not observed as updated within ``days`` days before ``as_of``.

    One row per owned repository id (name of its newest row, owner login)
    with ``last_activity``, its latest observation (NULL if never observed).
    ``as_of`` is an instant given by the caller, so the cut-off is a literal
    and no single-row table is joined to every repository.
    """
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(days)} DAYS")
    last = (
        activity.filter(F.col("repository_id").isNotNull())
        .groupBy(F.col("repository_id").alias("id"))
        .agg(F.max("datetime_updated").alias("last_activity"))
    )
    owned = repos_with_owner(repositories, accounts)
    joined = owned.join(last, "id", "left")
    return joined.filter(F.col("last_activity").isNull() | (F.col("last_activity") < cutoff)).select(
        "id", "name", "login", "last_activity"
    )


# Staged CSV commit rows.

def staged_reason() -> Column:
    """Why a staged commit row cannot be loaded, or NULL when it can."""
    date = parse_staged_instant(staged_text("date"))
    sha = staged_text("sha")
    author = strip_space(staged_text("author_id"))
    repo = strip_space(staged_text("repository_id"))

    def not_integer(c):
        return ~F.coalesce(c.rlike(INTEGER_SHAPE) & c.try_cast("bigint").isNotNull(), F.lit(False))

    return (
        F.when(date.isNull(), F.lit("date"))
        .when(~F.coalesce(sha.rlike(SHA_SHAPE), F.lit(False)), F.lit("sha"))
        .when(not_integer(author), F.lit("author_id"))
        .when(not_integer(repo), F.lit("repository_id"))
    )


def malformed_staged_commits(staged: DataFrame) -> DataFrame:
    """Staged rows that cannot be loaded, unchanged, with the first failing test as ``reason``."""
    return staged.withColumn("reason", staged_reason()).filter(F.col("reason").isNotNull())


def staged_commit_rows(staged: DataFrame) -> DataFrame:
    """Valid staged rows typed as commits, keeping ``staged_at`` for ordering."""
    valid = staged.filter(staged_reason().isNull())
    return valid.select(
        staged_text("sha").alias("sha"),
        parse_staged_instant(staged_text("date")).alias("date"),
        staged_text("message").alias("message"),
        strip_space(staged_text("comment_count")).try_cast("int").alias("comment_count"),
        staged_text("html_url").alias("html_url"),
        strip_space(staged_text("author_id")).try_cast("bigint").alias("author_id"),
        strip_space(staged_text("repository_id")).try_cast("bigint").alias("repository_id"),
        "staged_at", "file_name",
    )


def drain_rows(staged: DataFrame, commits: DataFrame) -> DataFrame:
    """Valid staged commits not stored yet; of a key staged several times, the latest copy."""
    rows = staged_commit_rows(staged)
    fresh = new_rows(rows, commits, ["repository_id", "sha"], (F.col("staged_at"), F.col("file_name")))
    return fresh.select("sha", "date", "message", "comment_count", "html_url", "author_id", "repository_id")


# Reconciliation and estimates.

def contributor_reconciliation(responses: DataFrame, commits: DataFrame) -> DataFrame:
    """Reported contribution counts against counts derived from stored commits, where they differ."""
    reported = extract.extract_contributors(responses).withColumnRenamed("contributions", "reported")
    repos = _keys(reported, "repository_id")
    stored = (
        commits.filter(not_null("repository_id", "author_id"))
        .join(repos, "repository_id", "left_semi")
        .groupBy("repository_id", F.col("author_id").alias("contributor_id"))
        .agg(F.count(F.lit(1)).alias("stored"))
    )
    both = reported.join(stored, ["repository_id", "contributor_id"], "full_outer")
    return both.select(
        "repository_id", "contributor_id", "reported",
        F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
    ).filter(~F.col("reported").eqNullSafe(F.col("stored")))


# Size of the distinct-count sketches (DataSketches HLL, log2 of the number
# of buckets).  At 2^14 buckets the relative standard error is about 0.8%,
# so a 5% error is six standard errors away; small groups are counted
# exactly, since the sketch keeps a plain list of hashes until it fills.
SKETCH_LG_K = 14


def sketched_distinct(col: str) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))


def approx_language_usage(languages: DataFrame, repositories: DataFrame) -> DataFrame:
    """``language_usage`` with a sketched estimate of distinct repositories per language.

    Sketches combine map-side and merge, so a language held by a third of all
    repositories costs one small sketch per task, not a shuffle of its ids.
    """
    copies = repositories.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    joined = languages.join(copies, languages.repository_id == copies.id)
    return joined.groupBy("language").agg(
        F.sum(F.col("used_count") * F.col("copies")).cast("bigint").alias("number_of_used"),
        sketched_distinct("id").alias("number_of_repositories"),
    )


def approx_repository_contributors(commits: DataFrame) -> DataFrame:
    """Exact commit rows and estimated distinct authors per repository."""
    return (
        commits.filter(F.col("repository_id").isNotNull())
        .groupBy("repository_id")
        .agg(
            F.count(F.lit(1)).alias("commit_rows"),
            sketched_distinct("author_id").alias("contributors"),
        )
    )


# Reference SQL, written independently of the DataFrame code, over views
# named after the tables.
_NEWEST_ORGS = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                                 created_at DESC NULLS LAST, html_url ASC NULLS LAST) AS rn
    FROM accounts WHERE type = 'Organization' AND id IS NOT NULL) WHERE rn = 1
"""

SEED_ORGANIZATIONS_SQL = """
SELECT DISTINCT lower(regexp_replace(login, '^\\s+|\\s+$', '', 'g')) AS login FROM seed_orgs
WHERE lower(regexp_replace(login, '^\\s+|\\s+$', '', 'g')) <> ''
"""

PENDING_SEEDS_SQL = """
SELECT login FROM (
  SELECT DISTINCT lower(regexp_replace(login, '^\\s+|\\s+$', '', 'g')) AS login FROM seed_orgs) s
WHERE login <> ''
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.type = 'Organization' AND lower(a.login) = s.login)
"""

ORGANIZATION_ACCOUNTS_SQL = "SELECT * FROM accounts WHERE type = 'Organization'"

REPOS_WITH_OWNER_SQL = """
WITH o AS (""" + _NEWEST_ORGS + """),
owned AS (
  SELECT r.id, r.name, o.login,
         row_number() OVER (PARTITION BY r.id ORDER BY r.updated_at DESC NULLS LAST,
                            r.created_at DESC NULLS LAST, r.html_url ASC NULLS LAST) AS rn
  FROM repositories r JOIN o ON o.id = r.organization_id WHERE r.id IS NOT NULL)
SELECT id, name, login FROM owned WHERE rn = 1
"""

ORGS_WITH_MEMBERS_SQL = """
SELECT DISTINCT login FROM accounts a
WHERE type = 'Organization' AND EXISTS (SELECT 1 FROM org_members m WHERE m.organization_id = a.id)
"""

ORGS_WITHOUT_REPOSITORIES_SQL = """
SELECT id, login FROM (""" + _NEWEST_ORGS + """) o
WHERE NOT EXISTS (SELECT 1 FROM repositories r WHERE r.organization_id = o.id)
"""

REPOSITORIES_WITHOUT_LANGUAGES_SQL = """
SELECT DISTINCT id FROM repositories r
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM repo_languages l WHERE l.repository_id = r.id)
"""

REPOS_WITHOUT_COMMITS_SQL = """
SELECT * FROM (""" + REPOS_WITH_OWNER_SQL + """) w
WHERE NOT EXISTS (SELECT 1 FROM commits c WHERE c.repository_id = w.id)
"""

UNKNOWN_LICENSE_KEYS_SQL = """
SELECT license_key, count(DISTINCT id) AS number_of_repositories FROM repositories r
WHERE license_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM licenses l WHERE l.key = r.license_key)
GROUP BY license_key
"""

APPROX_REPOSITORY_CONTRIBUTORS_EXACT_SQL = """
SELECT repository_id, count(*) AS commit_rows, count(DISTINCT author_id) AS contributors
FROM commits WHERE repository_id IS NOT NULL GROUP BY repository_id
"""

MALFORMED_STAGED_COMMITS_SQL = """
WITH s AS (
  SELECT *,
    nullif(date, '\\N') AS d, nullif(sha, '\\N') AS h,
    regexp_replace(nullif(author_id, '\\N'), '^\\s+|\\s+$', '', 'g') AS a,
    regexp_replace(nullif(repository_id, '\\N'), '^\\s+|\\s+$', '', 'g') AS r
  FROM staged_commits),
t AS (
  SELECT *, regexp_replace(d, '^\\s+|\\s+$', '', 'g') AS dt FROM s)
SELECT sha, date, message, comment_count, html_url, author_id, repository_id, file_name, staged_at,
  CASE
    WHEN dt IS NULL OR NOT regexp_full_match(dt, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
         OR try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'date'
    WHEN h IS NULL OR NOT regexp_full_match(h, '[0-9a-fA-F]{40}') THEN 'sha'
    WHEN a IS NULL OR NOT regexp_full_match(a, '[+-]?\\d+') OR try_cast(a AS BIGINT) IS NULL THEN 'author_id'
    WHEN r IS NULL OR NOT regexp_full_match(r, '[+-]?\\d+') OR try_cast(r AS BIGINT) IS NULL THEN 'repository_id'
  END AS reason
FROM t
WHERE reason IS NOT NULL
"""


NEW_COMMITS_SQL = """
SELECT sha, date, message, comment_count, html_url, author_id, repository_id
FROM (""" + extract.EXTRACT_COMMITS_SQL + """) e
WHERE sha IS NOT NULL AND repository_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM commits c WHERE c.repository_id = e.repository_id AND c.sha = e.sha)
"""

NEW_MEMBERSHIPS_SQL = "WITH " + extract.latest_items_sql(
    "/orgs/[^/]+/members", '[{"id": "BIGINT", "login": "VARCHAR"}]'
) + """
SELECT owner_id AS organization_id, item.id AS user_id FROM i
WHERE item.id IS NOT NULL AND item.login IS NOT NULL
EXCEPT ALL
SELECT organization_id, user_id FROM org_members
"""

MERGED_REPOSITORIES_SQL = """
SELECT DISTINCT * FROM repositories
UNION ALL
SELECT * FROM (""" + extract.EXTRACT_REPOSITORIES_SQL + """) e
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM repositories r WHERE r.id = e.id)
"""

LOOKUPS_SQL = """
  lk AS (
    SELECT lower(regexp_extract(path, '^/users/([^/]+)$', 1)) AS login_key, status, kind, body,
           row_number() OVER (PARTITION BY lower(regexp_extract(path, '^/users/([^/]+)$', 1))
                              ORDER BY fetched_at DESC, page DESC) AS rn
    FROM (SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
                 CASE WHEN json_valid(body) THEN json_type(body) END AS kind FROM api_responses)
    WHERE regexp_full_match(path, '/users/[^/]+')),
  found AS (
    SELECT login_key FROM lk
    WHERE rn = 1 AND status = 200 AND kind = 'OBJECT'
      AND json_extract_string(body, '$.id') IS NOT NULL AND json_extract_string(body, '$.login') IS NOT NULL)
"""

UNKNOWN_AUTHORS_SQL = "WITH " + extract.latest_items_sql(
    "/repos/[^/]+/[^/]+/commits", extract.COMMIT_ITEM_TYPE
) + "," + LOOKUPS_SQL + """,
  authors AS (
    SELECT author_id, login FROM (
      SELECT item.author.id AS author_id, item.author.login AS login,
             row_number() OVER (PARTITION BY item.author.id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
      FROM i WHERE item.author.id IS NOT NULL) WHERE rn = 1)
SELECT author_id, login, coalesce(lower(login) IN (SELECT login_key FROM found), FALSE) AS found
FROM authors a
WHERE NOT EXISTS (SELECT 1 FROM accounts s WHERE s.id = a.author_id)
"""

UNRESOLVED_COMMITS_SQL = "WITH " + LOOKUPS_SQL + """
SELECT * FROM (""" + extract.EXTRACT_COMMITS_SQL + """) e
WHERE NOT EXISTS (SELECT 1 FROM accounts s WHERE s.id = e.author_id)
  AND NOT coalesce(lower(author_login) IN (SELECT login_key FROM found), FALSE)
"""

CONTRIBUTOR_RECONCILIATION_SQL = """
WITH reported AS (""" + extract.EXTRACT_CONTRIBUTORS_SQL + """),
stored AS (
  SELECT repository_id, author_id AS contributor_id, count(*) AS n FROM commits
  WHERE repository_id IS NOT NULL AND author_id IS NOT NULL
    AND repository_id IN (SELECT repository_id FROM reported WHERE repository_id IS NOT NULL)
  GROUP BY 1, 2)
SELECT coalesce(r.repository_id, s.repository_id) AS repository_id,
       coalesce(r.contributor_id, s.contributor_id) AS contributor_id,
       r.contributions AS reported, coalesce(s.n, 0) AS stored
FROM reported r FULL OUTER JOIN stored s
  ON r.repository_id = s.repository_id AND r.contributor_id = s.contributor_id
WHERE r.contributions IS DISTINCT FROM coalesce(s.n, 0)
"""

# Valid staged commits not stored yet.  Copies of a key staged at the same
# instant may differ and either may be kept, so only its keys are exact.
DRAIN_STAGED_COMMITS_SQL = """
WITH s AS (
  SELECT *,
    regexp_replace(nullif(date, '\\N'), '^\\s+|\\s+$', '', 'g') AS dt,
    nullif(sha, '\\N') AS h,
    regexp_replace(nullif(author_id, '\\N'), '^\\s+|\\s+$', '', 'g') AS a,
    regexp_replace(nullif(repository_id, '\\N'), '^\\s+|\\s+$', '', 'g') AS r,
    regexp_replace(nullif(comment_count, '\\N'), '^\\s+|\\s+$', '', 'g') AS cc
  FROM staged_commits),
v AS (
  SELECT h AS sha, try_strptime(dt, '%Y-%m-%d %H:%M:%S') AS date, nullif(message, '\\N') AS message,
         try_cast(cc AS INTEGER) AS comment_count, nullif(html_url, '\\N') AS html_url,
         CAST(a AS BIGINT) AS author_id, CAST(r AS BIGINT) AS repository_id, staged_at
  FROM s
  WHERE dt IS NOT NULL AND regexp_full_match(dt, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    AND try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND h IS NOT NULL AND regexp_full_match(h, '[0-9a-fA-F]{40}')
    AND a IS NOT NULL AND regexp_full_match(a, '[+-]?\\d+') AND try_cast(a AS BIGINT) IS NOT NULL
    AND r IS NOT NULL AND regexp_full_match(r, '[+-]?\\d+') AND try_cast(r AS BIGINT) IS NOT NULL),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY repository_id, sha ORDER BY staged_at DESC) AS rn FROM v)
SELECT sha, date, message, comment_count, html_url, author_id, repository_id FROM latest
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM commits c WHERE c.repository_id = latest.repository_id AND c.sha = latest.sha)
"""

STALE_REPOSITORIES_SQL = """
WITH w AS (""" + REPOS_WITH_OWNER_SQL + """),
last AS (SELECT repository_id AS id, max(datetime_updated) AS last_activity FROM repo_activity
         WHERE repository_id IS NOT NULL GROUP BY 1),
as_of AS (SELECT max(datetime_updated) AS t FROM repo_activity)
SELECT w.id, w.name, w.login, last.last_activity
FROM w LEFT JOIN last ON last.id = w.id
WHERE last.last_activity IS NULL OR last.last_activity < (SELECT t FROM as_of) - INTERVAL 7 DAY
"""
