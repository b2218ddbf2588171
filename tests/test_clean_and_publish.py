"""Clean tables and published reports: cascades, quarantine, and what other sessions see."""

from collections import Counter

import pytest

from forgelake.plans import clean, daily
from forgelake.sources.publishing import publish_views
from forgelake.sources.tables import ParquetStore, RunClaimed, Tables, work_folder

from conftest import data_root

KEYS = {
    "accounts": ["id"], "licenses": ["key"], "org_members": ["organization_id", "user_id"], "repositories": ["id"],
    "commits": ["repository_id", "sha"], "repo_tags": ["commit_sha", "name"], "repo_languages": ["repository_id", "language"],
    "repo_activity": ["repository_id", "datetime_updated"],
}
PARENTS = {
    "org_members": {"organization_id": ("accounts", "id"), "user_id": ("accounts", "id")},
    "repositories": {"organization_id": ("accounts", "id")},
    "commits": {"author_id": ("accounts", "id"), "repository_id": ("repositories", "id")},
    "repo_tags": {"commit_sha": ("commits", "sha")},
    "repo_languages": {"repository_id": ("repositories", "id")},
    "repo_activity": {"repository_id": ("repositories", "id")},
}


def row_by_row(tables):
    """Counts and kept keys of every table, one row at a time."""
    kept, counts = {}, {}
    for name, key in KEYS.items():
        rows = tables[name].collect()
        good = []
        for row in rows:
            parents = PARENTS.get(name, {})
            whole = all(row[c] is not None for c in {*key, *parents})
            if whole and all(row[c] in kept[parent, column] for c, (parent, column) in parents.items()):
                good.append(row)
        for column in rows[0].asDict() if rows else ():
            kept[name, column] = {row[column] for row in good}
        keys = Counter(tuple(row[c] for c in key) for row in good)
        counts[name] = len(rows), len(rows) - len(good), len(good) - len(keys), len(keys)
        kept[name] = set(keys)
    return counts, kept


def test_clean_tables_equal_a_row_by_row_version(spark):
    tables = Tables(spark, str(data_root() / "odd"))
    folder = work_folder(spark, "clean-test")
    got = {r[0]: tuple(r[1:]) for r in clean.publish_clean_tables(tables, folder, "clean_test").collect()}
    counts, kept = row_by_row(tables)
    assert got == counts
    other = spark.newSession()
    for name, key in KEYS.items():
        published = other.table(f"clean_test.{name}")
        assert published.columns == tables[name].columns
        assert Counter(tuple(r) for r in published.select(*key).collect()) == Counter(kept[name])
        quarantine = spark.read.parquet(f"{folder}/quarantine/{name}")
        assert quarantine.count() == counts[name][1] and quarantine.where("reason IS NULL OR reason = ''").count() == 0
    keys = {r.key for r in other.table("clean_test.licenses").collect()}
    assert {r.license_key for r in other.table("clean_test.repositories").collect()} <= keys | {None}


def test_one_missing_account_takes_all_that_hangs_on_it(spark):
    # Made-up rows: account 2 isn't stored, so its repository, the commit there and the tag go.
    def made(schema, *rows):
        return spark.createDataFrame(rows, schema)

    small = {name: Tables(spark, str(data_root() / "sf0.001"))[name].limit(0) for name in KEYS}
    account = small["accounts"].schema
    small["accounts"] = made(account, (1, *[None] * (len(account) - 1)))
    repository = small["repositories"].schema
    small["repositories"] = made(repository, *((i, *[None] * (len(repository) - 3), "gone", i) for i in (1, 2)))
    commit = small["commits"].schema
    small["commits"] = made(commit, *((sha, None, None, None, None, 1, r) for sha, r in (("a", 1), ("b", 2), ("c", 2), ("c", 1), ("c", 1))))
    small["repo_tags"] = made(small["repo_tags"].schema, ("a", "v1", None), ("b", "v2", None), ("c", "v3", None), (None, "v4", None))
    folder = work_folder(spark, "clean-test")
    got = {r[0]: tuple(r[1:]) for r in clean.publish_clean_tables(small, folder, "clean_test").collect()}
    assert got["repositories"] == (2, 1, 0, 1) and got["commits"] == (5, 2, 1, 2) and got["repo_tags"] == (4, 2, 0, 2)
    assert got["repo_activity"] == (0, 0, 0, 0)
    assert spark.table("clean_test.repositories").first().license_key is None
    reasons = {r.reason for r in spark.read.parquet(f"{folder}/quarantine/repo_tags").collect()}
    assert reasons == {"commit_sha is in no kept row of commits", "commit_sha is NULL"}


def test_other_sessions_read_whole_reports(spark):
    built = {"report_a": spark.range(3), "report_b": spark.range(4)}
    daily.publish_reports(built, work_folder(spark, "reports-test"))
    other = spark.newSession()
    before = other.table("report_a")

    class Broken(Exception):
        pass

    class Unfinished:
        """A report whose second half can't be written."""

        @property
        def write(self):
            raise Broken

    with pytest.raises(Broken):
        daily.publish_reports({"report_a": spark.range(9), "report_b": Unfinished()}, work_folder(spark, "reports-test"))
    assert other.table("report_a").count() == 3 and other.table("report_b").count() == 4
    counts = daily.publish_reports({"report_a": spark.range(5), "report_b": spark.range(0)}, work_folder(spark, "reports-test"))
    assert {tuple(r) for r in counts.collect()} == {("report_a", 5), ("report_b", 0)}
    # The new run's rows, not both; a query planned before still has its files.
    assert other.table("report_a").count() == 5 and before.count() == 3


def test_a_replacement_that_stops_halfway_changes_nothing(spark, monkeypatch):
    from forgelake.sources import markers, tables

    schema = "repository_id bigint, language string, used_count bigint"
    first, second, third = (spark.createDataFrame([(i, "C", i)], schema) for i in (1, 2, 3))
    store = ParquetStore(spark, work_folder(spark, "store-test"))
    store.create(["repo_languages"])
    store.replace("repo_languages", first)
    store.replace("repo_languages", second)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(tables, "add_entry", stopped)
        with pytest.raises(KeyboardInterrupt):
            store.replace("repo_languages", third)
    assert [r.repository_id for r in store["repo_languages"].collect()] == [2]
    # A pointer that was cut off while it was written doesn't count either, and its number isn't used again.
    pointers = store._pointers("repo_languages")
    path = markers._file_system(spark, f"{pointers}/{3:08d}")[0].toUri().getPath()
    with open(path, "w") as file:
        file.write("half a pa")
    assert [r.repository_id for r in store["repo_languages"].collect()] == [2]
    store.replace("repo_languages", third)
    assert [r.repository_id for r in store["repo_languages"].collect()] == [3]


def test_of_two_runs_one_stops_and_a_failed_hour_runs_again(spark):
    from concurrent.futures import ThreadPoolExecutor

    root = work_folder(spark, "claims-test")

    def claimed(_):
        try:
            ParquetStore(spark, root).claim("hour-1")
        except RunClaimed:
            return False
        return True

    with ThreadPoolExecutor(8) as pool:
        assert sum(pool.map(claimed, range(8))) == 1
    store = ParquetStore(spark, root)
    store.settle("hour-1", done=False)
    store.claim("hour-1")
    store.settle("hour-1", done=True)
    with pytest.raises(RunClaimed):
        store.claim("hour-1")
    # A claim whose run died ends by itself.
    ParquetStore(spark, root, claim_hours=0).claim("hour-2")
    store.claim("hour-2")


def test_views_can_be_published_again_under_the_same_name(spark):
    for rows in (1, 2):
        folder = work_folder(spark, "views-test")
        spark.range(rows).write.parquet(folder)
        publish_views(spark, {"twice": folder}, "views_test")
        assert spark.newSession().table("views_test.twice").count() == rows
