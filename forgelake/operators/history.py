"""What stored commits tell about projects over time: releases, families of
forks, how much a project depends on few people, who stays, and wrong clocks.

One repository may hold a large share of all commits, so every operator
combines rows map-side first, and windows run over small aggregates or over one
month of a repository, never over all its commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from .. import schemas
from ..functions.columns import parse_api_instant
from ..sources.responses import endpoint, ok_array
from .components import connected_components
from .extract import COMMIT_ITEM_TYPE, RESPONSE_PATHS_SQL


def release_history(commits: DataFrame, tags: DataFrame) -> DataFrame:
    """Commits, authors and tags of each release since the one before it.

    A release is a date at which a repository has a tagged commit; its commits
    are those dated after the previous release, up to and including its own
    date.  Commits after the last release appear nowhere.
    """
    names = tags.filter(F.col("commit_sha").isNotNull() & F.col("name").isNotNull()).select(
        F.col("commit_sha").alias("sha"), "name").distinct()
    dated = commits.filter(F.col("repository_id").isNotNull() & F.col("sha").isNotNull() & F.col("date").isNotNull())
    month = F.trunc("date", "month").alias("month")

    # A row for each release, and one without a date for each month's untagged commits.
    marks = (
        dated.join(names, "sha", "left")
        .groupBy("repository_id", month, F.when(F.col("name").isNotNull(), F.col("date")).alias("date"))
        .agg(F.count_distinct("name").alias("number_of_tags"))
    )
    # Windows run from new to old, so that each row adds to the minimum so far.  A
    # month's own row comes before its releases and names the first one after the month.
    after = Window.partitionBy("repository_id").orderBy(F.desc("month"), F.desc_nulls_first("date"))
    marks = marks.withColumn("release", F.min("date").over(after)).filter("release is not null")

    # Where a commit is stored again, only its last row in a release counts.
    rows = Window.partitionBy("repository_id", "sha").orderBy("date")
    stored = dated.select("repository_id", "date", "author_id", F.lead("date").over(rows).alias("again_at"))
    onward = Window.partitionBy("repository_id", "month").orderBy(F.desc_nulls_first("date"))
    placed = (
        stored.withColumn("month", month).unionByName(marks, allowMissingColumns=True)
        .withColumn("released_at", F.min("release").over(onward))
    )
    # Rows of ``marks`` have a number of tags, commits have none.
    last = F.col("number_of_tags").isNull() & (F.col("again_at").isNull() | (F.col("again_at") > F.col("released_at")))
    released = placed.filter("released_at is not null").groupBy("repository_id", "released_at").agg(
        F.max("number_of_tags").alias("number_of_tags"), F.count_if(last).alias("number_of_commits"),
        F.count_distinct("author_id").alias("number_of_authors"))
    in_order = Window.partitionBy("repository_id").orderBy("released_at")
    return released.select(
        "repository_id", "released_at", F.lag("released_at").over(in_order).alias("previous_at"),
        "number_of_tags", "number_of_commits", "number_of_authors")


def fork_families(commits: DataFrame) -> DataFrame:
    """Repositories grouped by shared history, directly or through others.

    ``family_id`` is the smallest repository of the family.  A commit belongs to
    one family only, so each is counted at its smallest repository and the
    counts are added up.
    """
    held = commits.filter(F.col("sha").isNotNull()).select("repository_id", "sha").distinct()
    shas = held.groupBy("sha").agg(F.min("repository_id").alias("low"), F.max("repository_id").alias("high"))
    links = held.join(shas.where("low < high"), "sha").select(F.col("repository_id").alias("a"), F.col("low").alias("b")).distinct()
    found = connected_components(links).withColumnRenamed("node", "repository_id")
    counted = shas.groupBy(F.col("low").alias("repository_id")).agg(F.count("*").alias("n"))
    members = (
        commits.select("repository_id").distinct()
        .join(found, "repository_id", "left").join(counted, "repository_id", "left")
        .select("repository_id", F.coalesce("component", "repository_id").alias("family_id"), F.coalesce("n", F.lit(0)).alias("n"))
    )
    families = members.groupBy("family_id").agg(
        F.count("*").alias("number_of_repositories"), F.sum("n").alias("number_of_commits"))
    return members.join(families, "family_id").select("repository_id", "family_id", "number_of_repositories", "number_of_commits")


def key_authors(commits: DataFrame) -> DataFrame:
    """The smallest number of authors who wrote half of each repository's commits.

    Authors with equally many commits are counted together, so the running
    totals need one row for each such number, not one for each author.
    """
    written = commits.select("repository_id", "sha", "author_id").dropna().distinct()
    per_author = written.groupBy("repository_id", "author_id").agg(F.count("*").alias("n"))
    levels = per_author.groupBy("repository_id", "n").agg(F.count("*").alias("authors"))
    whole = Window.partitionBy("repository_id")
    above = whole.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        "repository_id", "n",
        F.sum(F.col("n") * F.col("authors")).over(whole).alias("number_of_commits"),
        F.sum("authors").over(whole).alias("number_of_authors"),
        F.coalesce(F.sum(F.col("n") * F.col("authors")).over(above), F.lit(0)).alias("before"),
        F.coalesce(F.sum("authors").over(above), F.lit(0)).alias("authors_before"),
    )
    # The last level that starts below half of the commits is where half is reached.
    needed = F.expr("authors_before + (number_of_commits - 2 * before + 2 * n - 1) div (2 * n)")
    return (
        levels.filter(2 * F.col("before") < F.col("number_of_commits"))
        .groupBy("repository_id", "number_of_commits", "number_of_authors")
        .agg(F.min_by(needed, "n").alias("key_authors"))
    )


def contributor_retention(commits: DataFrame, repositories: DataFrame) -> DataFrame:
    """Authors of each organization by the year they joined and the years they were active in."""
    owned = repositories.select(F.col("id").alias("repository_id"), "organization_id").distinct()
    active = commits.filter(F.col("author_id").isNotNull() & F.col("date").isNotNull()).select(
        "repository_id", "author_id", F.year("date").alias("year")).distinct()
    people = active.join(owned, "repository_id").groupBy("organization_id", "author_id").agg(
        F.min("year").alias("cohort"), F.collect_set("year").alias("years"))
    return (
        people.select("organization_id", "cohort", F.explode("years").alias("year"))
        .groupBy("organization_id", "cohort", "year").agg(F.count("*").alias("authors"))
    )


def commit_clock_skew(commits: DataFrame, repositories: DataFrame, responses: DataFrame) -> DataFrame:
    """Commits dated before their repository's creation or after the first fetch that returned them.

    Stored commits count, and those of every fetched page.  A commit is
    aggregated with its few dates, so stored and fetched ones share one shuffle.
    """
    pages = endpoint(responses, "commits").filter(ok_array())
    items = pages.select("repository_id", "fetched_at", F.explode(F.from_json("body", ArrayType(schemas.COMMIT_ITEM))).alias("item"))
    fetched = items.filter(F.col("item.author.id").isNotNull()).select(
        "repository_id", F.col("item.sha").alias("sha"), parse_api_instant(F.col("item.commit.author.date")).alias("date"), "fetched_at")
    stored = commits.select("repository_id", "sha", "date", F.lit(None).cast("timestamp").alias("fetched_at"))
    dates = (
        stored.unionByName(fetched).filter(F.col("repository_id").isNotNull() & F.col("sha").isNotNull())
        .groupBy("repository_id", "sha").agg(F.min("fetched_at").alias("fetched_at"), F.collect_set("date").alias("dates"))
        .select("repository_id", "sha", F.explode("dates").alias("date"), "fetched_at")
    )
    created = repositories.groupBy(F.col("id").alias("repository_id")).agg(F.min("created_at").alias("created_at"))
    return (
        dates.join(created, "repository_id", "left")
        .select(
            "repository_id", "sha", "date", "created_at", "fetched_at",
            F.coalesce(F.col("date") < F.col("created_at"), F.lit(False)).alias("before_creation"),
            F.coalesce(F.col("date") > F.col("fetched_at"), F.lit(False)).alias("after_fetch"),
        )
        .filter("before_creation OR after_fetch")
    )


# Reference SQL for DuckDB over views named like the tables.
RELEASE_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT repository_id, sha, date, author_id FROM commits WHERE sha IS NOT NULL AND date IS NOT NULL),
r AS (
  SELECT repository_id, date AS released_at, count(DISTINCT name) AS number_of_tags
  FROM c JOIN repo_tags t ON t.commit_sha = c.sha WHERE name IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, lag(released_at) OVER (PARTITION BY repository_id ORDER BY released_at) AS previous_at FROM r)
SELECT s.repository_id, released_at, previous_at, number_of_tags,
       count(DISTINCT sha) AS number_of_commits, count(DISTINCT author_id) AS number_of_authors
FROM s JOIN c ON c.repository_id = s.repository_id AND date <= released_at AND (previous_at IS NULL OR date > previous_at)
GROUP BY 1, 2, 3, 4
"""

FORK_FAMILIES_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT repository_id AS a, low AS b FROM commits
  JOIN (SELECT sha, min(repository_id) AS low FROM commits WHERE sha IS NOT NULL GROUP BY sha) USING (sha)),
near AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
  SELECT repository_id AS a, repository_id AS b FROM commits
  UNION SELECT reached.a, near.b FROM reached JOIN near ON near.a = reached.b),
families AS (SELECT a AS repository_id, min(b) AS family_id FROM reached GROUP BY a)
SELECT repository_id, family_id, number_of_repositories, number_of_commits
FROM families JOIN (
  SELECT family_id, count(DISTINCT repository_id) AS number_of_repositories, count(DISTINCT sha) AS number_of_commits
  FROM families JOIN commits USING (repository_id) GROUP BY 1) USING (family_id)
"""

KEY_AUTHORS_SQL = """
WITH a AS (
  SELECT repository_id, author_id, count(DISTINCT sha) AS n FROM commits
  WHERE repository_id IS NOT NULL AND sha IS NOT NULL AND author_id IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT repository_id, row_number() OVER w AS place, sum(n) OVER w AS so_far, sum(n) OVER (PARTITION BY repository_id) AS total
  FROM a WINDOW w AS (PARTITION BY repository_id ORDER BY n DESC, author_id ROWS UNBOUNDED PRECEDING))
SELECT repository_id, CAST(max(total) AS BIGINT) AS number_of_commits, count(*) AS number_of_authors,
       min(place) FILTER (WHERE 2 * so_far >= total) AS key_authors
FROM s GROUP BY 1
"""

CONTRIBUTOR_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT organization_id, author_id, CAST(year(date) AS INTEGER) AS year
  FROM commits JOIN repositories r ON r.id = repository_id WHERE date IS NOT NULL AND author_id IS NOT NULL),
c AS (SELECT *, min(year) OVER (PARTITION BY organization_id, author_id) AS cohort FROM a)
SELECT organization_id, cohort, year, count(*) AS authors FROM c GROUP BY 1, 2, 3
"""

COMMIT_CLOCK_SKEW_SQL = f"""
WITH pages AS (
  SELECT repository_id, fetched_at, unnest(json_transform(body, '{COMMIT_ITEM_TYPE}')) AS item
  FROM ({RESPONSE_PATHS_SQL})
  WHERE regexp_full_match(path, '/repos/[^/]+/[^/]+/commits') AND status = 200 AND kind = 'ARRAY'),
f AS (
  SELECT repository_id, item.sha AS sha, try_strptime(item.commit.author.date, '%Y-%m-%dT%H:%M:%SZ') AS date, fetched_at
  FROM pages WHERE item.author.id IS NOT NULL),
d AS (
  SELECT repository_id, sha, CAST(date AS TIMESTAMP) AS date FROM commits
  UNION SELECT repository_id, sha, date FROM f),
t AS (
  SELECT d.*, (SELECT CAST(min(created_at) AS TIMESTAMP) FROM repositories r WHERE r.id = d.repository_id) AS created_at, first_fetch AS fetched_at
  FROM d LEFT JOIN (SELECT repository_id, sha, CAST(min(fetched_at) AS TIMESTAMP) AS first_fetch FROM f GROUP BY 1, 2) USING (repository_id, sha)
  WHERE repository_id IS NOT NULL AND sha IS NOT NULL AND date IS NOT NULL)
SELECT *, coalesce(date < created_at, FALSE) AS before_creation, coalesce(date > fetched_at, FALSE) AS after_fetch
FROM t WHERE date < created_at OR date > fetched_at
"""
