"""Physical plans: no cartesian products anywhere, no Python outside the
listing parser, and filters and column pruning reaching the Parquet scan."""

import pytest

from conftest import data_root

from forgelake import commands

PURE = [
    "daily_activity", "language_usage", "license_usage", "organization_join_counts", "organization_summary",
    "repository_join_counts", "repository_summary", "author_summary", "organization_people", "duplicate_keys",
    "orphan_references", "invalid_values", "data_quality_summary", "shared_commit_shas", "extract_accounts",
    "extract_members", "extract_license_keys", "extract_licenses", "extract_repositories", "extract_commits",
    "extract_tags", "extract_languages", "extract_contributors", "failed_lookups", "complete_page_sets",
    "seed_organizations", "pending_seeds", "repos_with_owner", "orgs_with_members", "orgs_without_repositories",
    "repositories_without_languages", "repos_without_commits", "unknown_license_keys", "one_account_per_id",
    "new_memberships", "new_commits", "merged_repositories", "unknown_authors", "unresolved_commits",
    "malformed_staged_commits", "contributor_reconciliation", "approx_language_usage",
    "approx_repository_contributors", "rebuild_contributors", "ingest_organizations", "ingest_licenses",
    "ingest_members", "ingest_repositories", "ingest_languages", "ingest_commits", "ingest_tags",
    "drain_staged_commits", "fetch_pages", "fetch_objects",
]
WITH_LISTING = ["extract_listing", "new_repositories", "detect_activity", "refresh_commits", "refresh_tags",
                "refresh_languages"]

CROSS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE + WITH_LISTING)
def test_no_cross_join_and_python_only_for_listing_pages(spark, name):
    plan = _plan(getattr(commands, name)(spark, str(data_root() / "sf0.001")))
    assert not any(node in plan for node in CROSS), plan
    if name in PURE:
        assert not any(node in plan for node in PYTHON), plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = commands.organization_accounts(spark, str(data_root() / "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,Organization)]" in plan
    lang = _plan(commands.language_usage(spark, str(data_root() / "sf0.001")))
    assert "ReadSchema: struct<id:bigint>" in lang


def test_release_history_moves_commits_by_hash_and_month_only(spark):
    plan = _plan(commands.release_history(spark, str(data_root() / "sf0.001")))
    by_sha = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "sha#" in line]
    assert len(by_sha) <= 3, plan
    # Neither rows repeated for each distinct count nor windows that start over at every row.
    assert "Expand" not in plan and "unboundedfollowing" not in plan, plan
