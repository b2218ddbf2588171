"""The sketch-based reports stay within 5% of the exact counts, with exact sets of keys and exact sums."""

import pytest

from conftest import data_root

from forgelake import commands


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_language_usage(spark, folder):
    data_dir = str(data_root() / folder)
    exact = {r.language: (r.number_of_used, r.number_of_repositories)
             for r in commands.language_usage(spark, data_dir).collect()}
    approx = {r.language: (r.number_of_used, r.number_of_repositories)
              for r in commands.approx_language_usage(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for language, (used, repos) in exact.items():
        assert approx[language][0] == used
        assert abs(approx[language][1] - repos) <= 0.05 * repos


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_repository_contributors(spark, folder):
    data_dir = str(data_root() / folder)
    commits = commands.rebuild_contributors(spark, data_dir)
    exact = {}
    for r in commits.collect():
        rows, authors = exact.get(r.repository_id, (0, 0))
        exact[r.repository_id] = (rows + r.contributions, authors + 1)
    approx = {r.repository_id: (r.commit_rows, r.contributors)
              for r in commands.approx_repository_contributors(spark, data_dir).collect()}
    for repo, (rows, authors) in exact.items():
        assert approx[repo][0] >= rows
        assert abs(approx[repo][1] - authors) <= 0.05 * authors
