"""The reports over the stored tables.

Two reports exist in two forms.  The "join counts" forms keep the published
definitions, whose counts are taken over a multi-way join and so multiply;
the "summary" forms give the true count of each entity.  Every form is
computed by aggregating each child table by its join key first and joining
the small aggregates afterwards, so no join fans out rows and a hot key (one
organization, repository or author holding a large share of the rows) is
combined map-side before any shuffle.

Groups keyed by descriptive columns (name, URL, ...) are formed last, after
joining on ids, because NULLs group together and would mis-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import day_of
from .rows import newest_row_per_id

ORGANIZATION = "Organization"


def _desc(*cols):
    return [F.col(c).desc_nulls_first() for c in cols]


def organizations(accounts: DataFrame) -> DataFrame:
    """Accounts whose type is exactly ``Organization``."""
    return accounts.filter(F.col("type") == ORGANIZATION)


def contributions(commits: DataFrame) -> DataFrame:
    """Commit rows per repository and author (both non-NULL); a row stored twice counts twice."""
    return (
        commits.filter(F.col("repository_id").isNotNull() & F.col("author_id").isNotNull())
        .groupBy("repository_id", F.col("author_id").alias("contributor_id"))
        .agg(F.count(F.lit(1)).alias("contributions"))
    )


def daily_activity(activity: DataFrame) -> DataFrame:
    """Observations per repository and UTC day over all history, newest day first."""
    return (
        activity.groupBy("repository_id", day_of("datetime_updated").alias("date"))
        .agg(F.count("repository_id").alias("number_of_activities"))
        .orderBy(*_desc("date", "number_of_activities"))
    )


def activity_between(activity: DataFrame, start: str, end: str) -> DataFrame:
    """``daily_activity`` for the UTC days ``start <= day < end`` (ISO dates).

    The bounds become a range on the instant column itself, so Parquet
    statistics and a table partitioned by day can skip everything else.
    """
    lo = F.to_timestamp(F.lit(start))
    hi = F.to_timestamp(F.lit(end))
    kept = activity.filter((F.col("datetime_updated") >= lo) & (F.col("datetime_updated") < hi))
    return (
        kept.groupBy("repository_id", day_of("datetime_updated").alias("date"))
        .agg(F.count("repository_id").alias("number_of_activities"))
        .orderBy(*_desc("date", "number_of_activities"))
    )


def persist_by_day(daily: DataFrame, path: str, start: str, end: str) -> None:
    """Write daily counts partitioned by ``date``, replacing the days ``start <= date < end``.

    Dynamic partition overwrite leaves every other day's folder untouched,
    so re-running one range never rewrites the rest of history.  Each day of
    the range also gets a row without a count, so that a day which has
    become empty replaces its old counts too.
    """
    days = daily.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))).alias("date")
    )
    marks = days.select(F.lit(None).cast("bigint").alias("repository_id"), "date", F.lit(None).cast("bigint").alias("number_of_activities"))
    (
        daily.unionByName(marks).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def read_by_day(spark, path: str, start: str, end: str) -> DataFrame:
    """Daily counts persisted by ``persist_by_day`` for the days ``start <= date < end``."""
    schema = "repository_id BIGINT, number_of_activities BIGINT, date DATE"
    stored = spark.read.schema(schema).parquet(path)
    kept = stored.filter((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date")))
    return kept.filter("number_of_activities IS NOT NULL").select("repository_id", "date", "number_of_activities")


def language_usage(languages: DataFrame, repositories: DataFrame) -> DataFrame:
    """Bytes of code and distinct repositories per language (inner join: orphans drop out).

    Each repository's copies are counted once up front, so the join is one
    row per language row and repeated repositories weigh as copies.
    """
    copies = repositories.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    joined = languages.join(copies, languages.repository_id == copies.id, "inner")
    return (
        joined.groupBy("language")
        .agg(
            F.sum(F.col("used_count") * F.col("copies")).cast("bigint").alias("number_of_used"),
            F.count_distinct("id").alias("number_of_repositories"),
        )
        .orderBy(*_desc("number_of_used", "number_of_repositories"))
    )


def license_usage(licenses: DataFrame, repositories: DataFrame) -> DataFrame:
    """Repositories per license (key, name); repeated rows on either side multiply, as published."""
    per_key = (
        repositories.filter(F.col("license_key").isNotNull())
        .groupBy("license_key").agg(F.count("id").alias("n"))
    )
    joined = licenses.join(per_key, licenses.key == per_key.license_key, "inner")
    return (
        joined.groupBy("key", "name")
        .agg(F.sum("n").cast("bigint").alias("number_of_repositories"))
        .orderBy(*_desc("number_of_repositories"))
    )


def organization_join_counts(accounts: DataFrame, members: DataFrame, repositories: DataFrame) -> DataFrame:
    """Organization report as published: counts over organizations x members x repositories.

    Both counts equal member rows times repository rows of the organization;
    organizations lacking either are absent.
    """
    m = (
        members.filter(F.col("organization_id").isNotNull())
        .groupBy("organization_id")
        .agg(F.count(F.lit(1)).alias("m_rows"), F.count("user_id").alias("m_users"))
    )
    r = (
        repositories.filter(F.col("organization_id").isNotNull())
        .groupBy(F.col("organization_id").alias("r_org"))
        .agg(F.count(F.lit(1)).alias("r_rows"), F.count("id").alias("r_ids"))
    )
    orgs = organizations(accounts).select("id", "name", "html_url", "blog", "location")
    joined = orgs.join(m, orgs.id == m.organization_id).join(r, orgs.id == r.r_org)
    return (
        joined.groupBy("name", "html_url", "blog", "location")
        .agg(
            F.sum(F.col("m_users") * F.col("r_rows")).cast("bigint").alias("number_of_members"),
            F.sum(F.col("m_rows") * F.col("r_ids")).cast("bigint").alias("number_of_repositories"),
        )
        .orderBy(*_desc("number_of_members", "number_of_repositories"))
    )


def organization_summary(accounts: DataFrame, members: DataFrame, repositories: DataFrame, commits: DataFrame) -> DataFrame:
    """True member, repository and commit counts per organization, zeros included."""
    orgs = newest_row_per_id(organizations(accounts)).select("id", "name", "html_url", "blog", "location")
    n_members = (
        members.groupBy(F.col("organization_id").alias("id"))
        .agg(F.count_distinct("user_id").alias("number_of_members"))
    )
    repo_orgs = repositories.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("repository_id"), F.col("organization_id").alias("id")
    ).distinct()
    n_repos = repo_orgs.groupBy("id").agg(F.count(F.lit(1)).alias("number_of_repositories"))
    per_repo = (
        commits.filter(F.col("sha").isNotNull())
        .groupBy("repository_id").agg(F.count_distinct("sha").alias("n"))
    )
    n_commits = (
        repo_orgs.join(per_repo, "repository_id")
        .groupBy("id").agg(F.sum("n").cast("bigint").alias("number_of_commits"))
    )
    out = orgs.join(n_members, "id", "left").join(n_repos, "id", "left").join(n_commits, "id", "left")
    counts = ["number_of_members", "number_of_repositories", "number_of_commits"]
    return (
        out.select("id", "name", "html_url", "blog", "location",
                   *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
        .orderBy(*_desc("number_of_members", "number_of_repositories"))
    )


def repository_join_counts(repositories: DataFrame, commits: DataFrame, languages: DataFrame, tags: DataFrame) -> DataFrame:
    """Repository report as published: counts over repositories x commits x languages x tags.

    Commit, language and tag counts all equal (commit-tag pairs) times
    language rows; contributors are the distinct authors of tagged commits.
    Repositories without a tagged commit or without languages are absent.
    """
    tags_per_sha = tags.filter(F.col("commit_sha").isNotNull()).groupBy("commit_sha").agg(
        F.count(F.lit(1)).alias("t_rows")
    )
    tagged = commits.filter(F.col("repository_id").isNotNull()).join(
        tags_per_sha, commits.sha == tags_per_sha.commit_sha
    )
    per_repo = tagged.groupBy("repository_id").agg(F.sum("t_rows").alias("ct_rows"))
    langs = (
        languages.filter(F.col("repository_id").isNotNull())
        .groupBy(F.col("repository_id").alias("l_repo"))
        .agg(F.count(F.lit(1)).alias("l_rows"), F.count("language").alias("l_named"))
    )
    repos = repositories.filter(F.col("id").isNotNull()).select("id", "name", "full_name", "html_url")
    joined = (
        repos.join(per_repo, repos.id == per_repo.repository_id)
        .join(langs, repos.id == langs.l_repo)
    )
    counts = joined.groupBy("name", "full_name", "html_url").agg(
        F.sum(F.col("ct_rows") * F.col("l_rows")).cast("bigint").alias("number_of_commits"),
        F.sum(F.col("ct_rows") * F.col("l_named")).cast("bigint").alias("number_of_languages"),
        F.sum(F.col("ct_rows") * F.col("l_rows")).cast("bigint").alias("number_of_tags"),
    )
    authors = tagged.filter(F.col("author_id").isNotNull()).select("repository_id", "author_id").distinct()
    groups = joined.select("id", "name", "full_name", "html_url").distinct()
    contributors = (
        groups.join(authors, groups.id == authors.repository_id)
        .groupBy("name", "full_name", "html_url")
        .agg(F.count_distinct("author_id").alias("number_of_contributors"))
    )
    keys = ["name", "full_name", "html_url"]
    out = counts.join(contributors, [counts[k].eqNullSafe(contributors[k]) for k in keys], "left")
    return (
        out.select(*[counts[k] for k in keys], "number_of_commits",
                   F.coalesce("number_of_contributors", F.lit(0)).cast("bigint").alias("number_of_contributors"),
                   "number_of_languages", "number_of_tags")
        .orderBy(*_desc("number_of_commits", "number_of_contributors", "number_of_languages", "number_of_tags"))
    )


def repository_summary(repositories: DataFrame, commits: DataFrame, languages: DataFrame, tags: DataFrame) -> DataFrame:
    """True commit, contributor, language and tag counts per repository, zeros included.

    A tag counts for every repository holding its commit.
    """
    repos = newest_row_per_id(repositories).select("id", "name", "full_name", "html_url")
    c = commits.filter(F.col("repository_id").isNotNull())
    n_commits = c.groupBy(F.col("repository_id").alias("id")).agg(
        F.count_distinct("sha").alias("number_of_commits"),
        F.count_distinct("author_id").alias("number_of_contributors"),
    )
    n_langs = languages.groupBy(F.col("repository_id").alias("id")).agg(
        F.count_distinct("language").alias("number_of_languages")
    )
    shas = c.filter(F.col("sha").isNotNull()).select("repository_id", "sha").distinct()
    tag_pairs = tags.filter(F.col("commit_sha").isNotNull() & F.col("name").isNotNull()).select(
        "commit_sha", "name"
    ).distinct()
    n_tags = (
        shas.join(tag_pairs, shas.sha == tag_pairs.commit_sha)
        .groupBy(F.col("repository_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("number_of_tags"))
    )
    out = repos.join(n_commits, "id", "left").join(n_langs, "id", "left").join(n_tags, "id", "left")
    counts = ["number_of_commits", "number_of_contributors", "number_of_languages", "number_of_tags"]
    return (
        out.select("id", "name", "full_name", "html_url",
                   *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in counts])
        .orderBy(*_desc(*counts))
    )


def author_summary(accounts: DataFrame, commits: DataFrame, repositories: DataFrame) -> DataFrame:
    """Commits and distinct repositories per account that authored commits (no type filter)."""
    pairs = (
        commits.filter(F.col("author_id").isNotNull() & F.col("repository_id").isNotNull())
        .groupBy("author_id", "repository_id")
        .agg(F.count("sha").alias("shas"))
    )
    return author_summary_of_pairs(accounts, pairs, repositories)


def author_summary_of_pairs(accounts: DataFrame, pairs: DataFrame, repositories: DataFrame) -> DataFrame:
    """``author_summary`` from the number of commits (``shas``) of each author in each repository."""
    copies = repositories.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    per_author = pairs.join(copies, pairs.repository_id == copies.id).select(
        "author_id", "repository_id", (F.col("shas") * F.col("copies")).alias("n")
    )
    people = accounts.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("author_id"), "name", "html_url", "blog", "location"
    )
    joined = people.join(per_author, "author_id")
    return (
        joined.groupBy("name", "html_url", "blog", "location")
        .agg(
            F.sum("n").cast("bigint").alias("number_of_commits"),
            F.count_distinct("repository_id").alias("number_of_repositories"),
        )
        .orderBy(*_desc("number_of_commits", "number_of_repositories"))
    )


def organization_people(accounts: DataFrame, members: DataFrame) -> DataFrame:
    """Organizations and their members with both accounts' logins and names."""
    newest = newest_row_per_id(accounts).select("id", "login", "name", "type")
    orgs = newest_row_per_id(organizations(accounts)).select(
        F.col("id").alias("organization_id"),
        F.col("login").alias("organization_login"),
        F.col("name").alias("organization_name"),
    )
    users = newest.select(
        F.col("id").alias("user_id"), F.col("login").alias("user_login"), F.col("name").alias("user_name")
    )
    pairs = members.filter(F.col("organization_id").isNotNull() & F.col("user_id").isNotNull()).distinct()
    return (
        pairs.join(orgs, "organization_id").join(users, "user_id")
        .select("organization_id", "organization_login", "organization_name", "user_id", "user_login", "user_name")
    )


def monthly_commits(commits: DataFrame) -> DataFrame:
    """Distinct commits and authors per repository and UTC calendar month of the author date.

    Commits without a date, sha or repository are left out; a commit stored
    twice counts once.
    """
    dated = commits.filter(F.col("repository_id").isNotNull() & F.col("sha").isNotNull() & F.col("date").isNotNull())
    return (
        dated.groupBy("repository_id", F.trunc(F.to_date("date"), "month").alias("month"))
        .agg(F.count_distinct("sha").alias("number_of_commits"),
             F.count_distinct("author_id").alias("number_of_authors"))
        .orderBy(F.col("month").desc(), F.col("number_of_commits").desc())
    )


def organization_languages(accounts: DataFrame, repositories: DataFrame, languages: DataFrame) -> DataFrame:
    """Bytes of code per organization and language, with the language's share of the organization's bytes.

    A repository counts once per organization however often it is stored;
    language rows count as stored.  The organization total is an aggregate
    joined back on the organization id (no window, so a large organization
    is combined map-side like any other).
    """
    owned = repositories.filter(F.col("id").isNotNull() & F.col("organization_id").isNotNull()).select(
        F.col("id").alias("repository_id"), "organization_id"
    ).distinct()
    orgs = organizations(accounts).filter(F.col("id").isNotNull()).select(
        F.col("id").alias("organization_id")).distinct()
    rows = (
        languages.filter(F.col("repository_id").isNotNull())
        .join(owned.join(orgs, "organization_id", "left_semi"), "repository_id")
        .groupBy("organization_id", "language")
        .agg(F.sum("used_count").cast("bigint").alias("number_of_bytes"),
             F.count_distinct("repository_id").alias("number_of_repositories"))
    )
    totals = rows.groupBy("organization_id").agg(F.sum("number_of_bytes").alias("total"))
    return rows.join(totals, "organization_id").select(
        "organization_id", "language", "number_of_bytes", "number_of_repositories",
        F.when(F.col("total") > 0, F.col("number_of_bytes") / F.col("total")).alias("share"),
    )


# Reference SQL of each report, written independently of the DataFrame code
# (plain joins, no pre-aggregation), over views named after the tables.
DAILY_ACTIVITY_SQL = """
SELECT repository_id, CAST(datetime_updated AS DATE) AS date, count(repository_id) AS number_of_activities
FROM repo_activity GROUP BY 1, 2
"""

ACTIVITY_BETWEEN_SQL = """
SELECT repository_id, CAST(datetime_updated AS DATE) AS date, count(repository_id) AS number_of_activities
FROM repo_activity
WHERE CAST(datetime_updated AS DATE) >= DATE '2024-06-10' AND CAST(datetime_updated AS DATE) < DATE '2024-06-17'
GROUP BY 1, 2
"""

LANGUAGE_USAGE_SQL = """
SELECT l.language, CAST(sum(l.used_count) AS BIGINT) AS number_of_used,
       count(DISTINCT r.id) AS number_of_repositories
FROM repo_languages l JOIN repositories r ON l.repository_id = r.id
GROUP BY l.language
"""

LICENSE_USAGE_SQL = """
SELECT l.key, l.name, count(r.id) AS number_of_repositories
FROM licenses l JOIN repositories r ON l.key = r.license_key
GROUP BY l.key, l.name
"""

ORGANIZATION_JOIN_COUNTS_SQL = """
SELECT a.name, a.html_url, a.blog, a.location,
       count(m.user_id) AS number_of_members, count(r.id) AS number_of_repositories
FROM accounts a
JOIN org_members m ON a.id = m.organization_id
JOIN repositories r ON r.organization_id = a.id
WHERE a.type = 'Organization'
GROUP BY a.name, a.html_url, a.blog, a.location
"""

ORGANIZATION_SUMMARY_SQL = """
WITH o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                                 created_at DESC NULLS LAST, html_url ASC NULLS LAST) AS rn
    FROM accounts WHERE type = 'Organization' AND id IS NOT NULL) WHERE rn = 1),
mem AS (SELECT organization_id AS id, count(DISTINCT user_id) AS n FROM org_members GROUP BY 1),
rep AS (SELECT organization_id AS id, count(DISTINCT id) AS n FROM repositories GROUP BY 1),
com AS (
  SELECT r.organization_id AS id, count(DISTINCT (c.repository_id, c.sha)) AS n
  FROM (SELECT DISTINCT id, organization_id FROM repositories WHERE id IS NOT NULL) r
  JOIN commits c ON c.repository_id = r.id
  WHERE c.sha IS NOT NULL
  GROUP BY 1)
SELECT o.id, o.name, o.html_url, o.blog, o.location,
       coalesce(mem.n, 0) AS number_of_members, coalesce(rep.n, 0) AS number_of_repositories,
       coalesce(com.n, 0) AS number_of_commits
FROM o LEFT JOIN mem ON mem.id = o.id LEFT JOIN rep ON rep.id = o.id LEFT JOIN com ON com.id = o.id
"""

REPOSITORY_JOIN_COUNTS_SQL = """
SELECT r.name, r.full_name, r.html_url,
       count(c.sha) AS number_of_commits, count(DISTINCT c.author_id) AS number_of_contributors,
       count(l.language) AS number_of_languages, count(t.commit_sha) AS number_of_tags
FROM repositories r
JOIN commits c ON c.repository_id = r.id
JOIN repo_languages l ON l.repository_id = r.id
JOIN repo_tags t ON t.commit_sha = c.sha
GROUP BY r.name, r.full_name, r.html_url
"""

REPOSITORY_SUMMARY_SQL = """
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                                 created_at DESC NULLS LAST, html_url ASC NULLS LAST) AS rn
    FROM repositories WHERE id IS NOT NULL) WHERE rn = 1),
c AS (SELECT repository_id AS id, count(DISTINCT sha) AS nc, count(DISTINCT author_id) AS na
      FROM commits GROUP BY 1),
l AS (SELECT repository_id AS id, count(DISTINCT language) AS n FROM repo_languages GROUP BY 1),
t AS (SELECT s.repository_id AS id, count(DISTINCT (tg.commit_sha, tg.name)) AS n
      FROM (SELECT DISTINCT repository_id, sha FROM commits WHERE sha IS NOT NULL) s
      JOIN repo_tags tg ON tg.commit_sha = s.sha
      WHERE tg.name IS NOT NULL
      GROUP BY 1)
SELECT r.id, r.name, r.full_name, r.html_url,
       coalesce(c.nc, 0) AS number_of_commits, coalesce(c.na, 0) AS number_of_contributors,
       coalesce(l.n, 0) AS number_of_languages, coalesce(t.n, 0) AS number_of_tags
FROM r LEFT JOIN c ON c.id = r.id LEFT JOIN l ON l.id = r.id LEFT JOIN t ON t.id = r.id
"""

AUTHOR_SUMMARY_SQL = """
SELECT a.name, a.html_url, a.blog, a.location,
       count(c.sha) AS number_of_commits, count(DISTINCT r.id) AS number_of_repositories
FROM commits c
JOIN accounts a ON c.author_id = a.id
JOIN repositories r ON r.id = c.repository_id
GROUP BY a.name, a.html_url, a.blog, a.location
"""

ORGANIZATION_PEOPLE_SQL = """
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                                 created_at DESC NULLS LAST, html_url ASC NULLS LAST) AS rn
    FROM accounts WHERE id IS NOT NULL) WHERE rn = 1),
orgs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                                 created_at DESC NULLS LAST, html_url ASC NULLS LAST) AS rn
    FROM accounts WHERE id IS NOT NULL AND type = 'Organization') WHERE rn = 1)
SELECT DISTINCT m.organization_id, o.login AS organization_login, o.name AS organization_name,
       m.user_id, u.login AS user_login, u.name AS user_name
FROM org_members m JOIN orgs o ON o.id = m.organization_id JOIN newest u ON u.id = m.user_id
"""

CONTRIBUTIONS_SQL = """
SELECT repository_id, author_id AS contributor_id, count(*) AS contributions
FROM commits WHERE repository_id IS NOT NULL AND author_id IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_COMMITS_SQL = """
SELECT repository_id, CAST(date_trunc('month', date) AS DATE) AS month,
       count(DISTINCT sha) AS number_of_commits, count(DISTINCT author_id) AS number_of_authors
FROM commits
WHERE repository_id IS NOT NULL AND sha IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
"""

ORGANIZATION_LANGUAGES_SQL = """
WITH owned AS (
  SELECT DISTINCT r.id AS repository_id, r.organization_id
  FROM repositories r
  WHERE r.id IS NOT NULL
    AND r.organization_id IN (SELECT id FROM accounts WHERE type = 'Organization' AND id IS NOT NULL)),
per AS (
  SELECT o.organization_id, l.language, CAST(sum(l.used_count) AS BIGINT) AS number_of_bytes,
         count(DISTINCT l.repository_id) AS number_of_repositories
  FROM repo_languages l JOIN owned o ON o.repository_id = l.repository_id
  GROUP BY 1, 2)
SELECT organization_id, language, number_of_bytes, number_of_repositories,
       CASE WHEN sum(number_of_bytes) OVER (PARTITION BY organization_id) > 0
            THEN number_of_bytes / sum(number_of_bytes) OVER (PARTITION BY organization_id) END AS share
FROM per
"""
