"""Project history over a few rows made for each test."""

from datetime import datetime

from forgelake.operators import history


def test_releases_count_stored_again_commits_once_and_skip_null_keys(spark):
    def at(month, day):
        return datetime(2020, month, day)

    commits = spark.createDataFrame(
        [
            (1, "a", at(1, 5), 10), (1, "a", at(1, 5), 10),  # twice the same row
            (1, "b", at(1, 9), 11), (1, "b", at(1, 9), 12),  # one commit, two authors
            (1, "c", at(1, 20), None), (1, "c", at(3, 2), 13),  # two dates in one release
            (1, "d", at(3, 2), 10), (1, "d", at(6, 1), 10),  # two dates in two releases
            (1, "e", at(7, 1), 14),  # after the last release
            (2, "b", at(5, 1), 11),  # a fork holds a tagged commit
            (3, "x", at(1, 1), 10),  # never released
            (None, "b", at(1, 1), 10), (1, None, at(1, 1), 15), (1, "b", None, 16),
        ],
        "repository_id long, sha string, date timestamp, author_id long",
    )
    tags = spark.createDataFrame(
        [("b", "v1"), ("b", "v1"), ("b", "stable"), ("d", "v2"), ("a", None), (None, "v3"), ("gone", "v4")],
        "commit_sha string, name string",
    )
    found = history.release_history(commits, tags).orderBy("repository_id", "released_at")
    assert [tuple(r) for r in found.collect()] == [
        (1, at(1, 9), None, 2, 2, 3),
        (1, at(3, 2), at(1, 9), 1, 2, 2),
        (1, at(6, 1), at(3, 2), 1, 1, 1),
        (2, at(5, 1), None, 2, 1, 1),
    ]
    assert history.release_history(commits.limit(0), tags).count() == 0
    assert history.release_history(commits, tags.limit(0)).count() == 0
