"""Reports, targets and checks on a tiny hand-made dataset with known answers.

All rows are made up for the test: three organizations (one without
members, one without repositories), shared repository names, a NULL and an
unused license, repositories without commits or languages, a commit with
two tags, an orphan tag and an orphan language row.
"""

import datetime as dt

import pytest

from forgelake import schemas
from forgelake.operators import checks, incremental, reports


def _frame(spark, schema, rows, **fixed):
    names = [f.name for f in schema.fields]
    full = []
    for i, row in enumerate(rows):
        values = dict.fromkeys(names)
        values.update(row)
        if "html_url" in names and values["html_url"] is None:
            values["html_url"] = f"https://example.test/{schema.fields[0].name}/{i}"
        full.append(tuple(values[n] for n in names))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def tables(spark):
    accounts = _frame(spark, schemas.ACCOUNTS, [
        dict(id=1, login="acme", type="Organization"), dict(id=2, login="Bolt", type="Organization"),
        dict(id=3, login="cove", type="Organization"), dict(id=10, login="ann", type="User"),
        dict(id=11, login="bob", type="User"), dict(id=12, login="cy", type="User"),
    ])
    members = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (3, 10)], schemas.ORG_MEMBERS)
    licenses = _frame(spark, schemas.LICENSES, [
        dict(key="mit", name="MIT"), dict(key="apache", name="Apache"), dict(key="unused", name="Unused"),
    ])
    repositories = _frame(spark, schemas.REPOSITORIES, [
        dict(id=100, name="core", full_name="acme/core", license_key="mit", organization_id=1),
        dict(id=101, name="docs", full_name="acme/docs", license_key=None, organization_id=1),
        dict(id=200, name="core", full_name="Bolt/core", license_key="mit", organization_id=2),
        dict(id=201, name="empty", full_name="Bolt/empty", license_key="apache", organization_id=2),
    ])
    commits = _frame(spark, schemas.COMMITS, [
        dict(sha="c1", author_id=10, repository_id=100), dict(sha="c2", author_id=10, repository_id=100),
        dict(sha="c3", author_id=11, repository_id=100), dict(sha="c4", author_id=10, repository_id=101),
        dict(sha="c5", author_id=11, repository_id=200),
    ])
    tags = _frame(spark, schemas.REPO_TAGS, [
        dict(commit_sha="c1", name="v1"), dict(commit_sha="c1", name="v1.0"), dict(commit_sha="c2", name="v2"),
        dict(commit_sha="c4", name="d1"), dict(commit_sha="zz", name="orphan"),
    ])
    languages = spark.createDataFrame(
        [(100, "Python", 700), (100, "C", 300), (200, "Python", 50), (999, "Go", 5)], schemas.REPO_LANGUAGES
    )
    activity = spark.createDataFrame([
        (100, dt.datetime(2024, 1, 1, 10)), (100, dt.datetime(2024, 1, 1, 23, 59, 59)),
        (100, dt.datetime(2024, 1, 2)), (200, dt.datetime(2024, 1, 2, 8)),
    ], schemas.REPO_ACTIVITY)
    return {
        "accounts": accounts, "org_members": members, "licenses": licenses, "repositories": repositories,
        "commits": commits, "repo_tags": tags, "repo_languages": languages, "repo_activity": activity,
    }


def _set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_contributions(tables):
    got = _set(reports.contributions(tables["commits"]), "repository_id", "contributor_id", "contributions")
    assert got == [(100, 10, 2), (100, 11, 1), (101, 10, 1), (200, 11, 1)]


def test_daily_activity_and_order(tables):
    df = reports.daily_activity(tables["repo_activity"])
    rows = [(r.repository_id, r.date.isoformat(), r.number_of_activities) for r in df.collect()]
    assert sorted(rows) == [(100, "2024-01-01", 2), (100, "2024-01-02", 1), (200, "2024-01-02", 1)]
    assert [r[1] for r in rows] == sorted([r[1] for r in rows], reverse=True)


def test_language_usage(tables):
    df = reports.language_usage(tables["repo_languages"], tables["repositories"])
    assert [tuple(r) for r in df.collect()] == [("Python", 750, 2), ("C", 300, 1)]


def test_license_usage(tables):
    got = _set(reports.license_usage(tables["licenses"], tables["repositories"]), "key", "number_of_repositories")
    assert got == [("apache", 1), ("mit", 2)]


def test_organization_join_counts(tables):
    df = reports.organization_join_counts(tables["accounts"], tables["org_members"], tables["repositories"])
    assert [(r.number_of_members, r.number_of_repositories) for r in df.collect()] == [(6, 6)]


def test_organization_summary(tables):
    df = reports.organization_summary(tables["accounts"], tables["org_members"], tables["repositories"],
                                      tables["commits"])
    got = {r.id: (r.number_of_members, r.number_of_repositories, r.number_of_commits) for r in df.collect()}
    assert got == {1: (3, 2, 4), 3: (1, 0, 0), 2: (0, 2, 1)}


def test_repository_join_counts(tables):
    df = reports.repository_join_counts(tables["repositories"], tables["commits"], tables["repo_languages"],
                                        tables["repo_tags"])
    assert [tuple(r)[3:] for r in df.collect()] == [(6, 1, 6, 6)]


def test_repository_summary_and_order(tables):
    df = reports.repository_summary(tables["repositories"], tables["commits"], tables["repo_languages"],
                                    tables["repo_tags"])
    rows = [(r.full_name, r.number_of_commits, r.number_of_contributors, r.number_of_languages, r.number_of_tags)
            for r in df.collect()]
    assert rows == [
        ("acme/core", 3, 2, 2, 3), ("Bolt/core", 1, 1, 1, 0), ("acme/docs", 1, 1, 0, 1), ("Bolt/empty", 0, 0, 0, 0),
    ]


def test_author_summary(tables):
    df = reports.author_summary(tables["accounts"], tables["commits"], tables["repositories"])
    assert sorted((r.number_of_commits, r.number_of_repositories) for r in df.collect()) == [(2, 2), (3, 2)]


def test_repos_without_commits(tables):
    df = incremental.repos_without_commits(tables["repositories"], tables["commits"], tables["accounts"])
    assert _set(df, "id", "login") == [(201, "Bolt")]


def test_orphans(tables):
    df = checks.orphan_references(tables)
    got = _set(df, "child_table", "value")
    assert ("repo_tags", "zz") in got and ("repo_languages", "999") in got


def test_no_duplicate_keys_in_clean_data(tables):
    assert checks.duplicate_keys(tables).count() == 0
