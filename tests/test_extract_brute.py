"""Extraction jobs against the row-by-row Python versions in ``brute``."""

from collections import Counter

import pytest

import brute
from conftest import data_root

from forgelake import commands


def _spark_rows(df):
    return Counter(tuple(brute.utc(v) for v in r) for r in df.collect())


def _expected(rows):
    return Counter(tuple(brute.utc(v) for v in r) for r in rows)


CASES = {
    "extract_accounts": lambda r, d: brute.extract_accounts(r),
    "extract_commits": lambda r, d: brute.extract_commits(r),
    "extract_tags": lambda r, d: brute.extract_tags(r),
    "extract_languages": lambda r, d: brute.extract_languages(r),
    "extract_repositories": lambda r, d: brute.extract_repositories(r),
    "extract_members": lambda r, d: brute.extract_members(r),
    "extract_contributors": lambda r, d: brute.extract_contributors(r),
    "extract_licenses": lambda r, d: brute.extract_licenses(r),
    "extract_license_keys": lambda r, d: brute.extract_license_keys(r),
    "failed_lookups": lambda r, d: brute.failed_lookups(r),
    "complete_page_sets": lambda r, d: brute.complete_page_sets(r),
    "unknown_authors": lambda r, d: brute.unknown_authors(r, brute.rows(d, "accounts")),
    "unresolved_commits": lambda r, d: brute.unresolved_commits(r, brute.rows(d, "accounts")),
}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_extraction_matches_row_by_row_version(spark, folder, name):
    data_dir = data_root() / folder
    responses = [dict(r, fetched_at=brute.utc(r["fetched_at"])) for r in brute.rows(data_dir, "api_responses")]
    expected = _expected(CASES[name](responses, data_dir))
    got = _spark_rows(getattr(commands, name)(spark, str(data_dir)))
    assert got == expected, (
        f"missing {list((expected - got).elements())[:3]}, extra {list((got - expected).elements())[:3]}"
    )
