"""Tables in which the rows of a few keys are replaced."""

import random
from collections import Counter
from pathlib import Path

import pytest

from forgelake import schemas
from forgelake.sources import keyed
from forgelake.sources.keyed import KeyedTable, Overtaken
from forgelake.sources.tables import ParquetStore, work_folder

SCHEMA = schemas.REPO_LANGUAGES


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _keys(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "repository_id bigint")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _files(path):
    return {str(f): f.stat().st_mtime_ns for f in Path(path.removeprefix("file:")).rglob("*.parquet")}


def test_replacements_equal_a_plain_list_and_leave_other_buckets_alone(spark):
    path = work_folder(spark, "keyed-test")
    table = KeyedTable(spark, path, SCHEMA, "repository_id", buckets=16)
    table.create()
    assert table.read().count() == 0
    chance = random.Random(4)
    # Repeated rows and NULL keys are kept like any others.
    plain = [(i % 40 or None, "C", i) for i in range(100)] + [(7, "Go", 1)] * 2
    table.append(_frame(spark, plain))
    for step in range(3):
        keys = chance.sample(range(1, 40), 2) + ([None] if step == 1 else [])
        # One key of the two gets new rows, the other one loses its old ones.
        fresh = [(keys[0], "Rust", step), (keys[-1], None, None)]
        before = _files(path)
        table.replace_keys(_keys(spark, keys), _frame(spark, fresh))
        after = _files(path)
        assert before.items() <= after.items()
        assert len({f.split("bucket=")[1].split("/")[0] for f in after.keys() - before.keys()}) <= 3
        added = [(keys[0], "Zig", 5), (99, "C", step)]
        table.append(_frame(spark, added))
        plain = [row for row in plain if row[0] not in keys] + fresh + added
        # A reader with another setting follows the table's own number of buckets.
        assert _rows(KeyedTable(spark, path, SCHEMA, "repository_id").read()) == Counter(plain)
    wanted = [None, 7, 1000]
    assert _rows(table.read_keys(_keys(spark, wanted))) == Counter(row for row in plain if row[0] in wanted)


def test_a_replacement_that_stops_or_is_overtaken_changes_nothing(spark, monkeypatch):
    table = KeyedTable(spark, work_folder(spark, "keyed-test"), SCHEMA, "repository_id", buckets=4)
    table.create()
    table.append(_frame(spark, [(1, "C", 1), (2, "C", 2)]))
    with monkeypatch.context() as patched:
        patched.setattr(keyed, "add_entry", lambda *_: False)
        with pytest.raises(Overtaken):
            table.replace_keys(_keys(spark, [1]), _frame(spark, [(1, "Go", 9)]))
    assert _rows(table.read()) == Counter([(1, "C", 1), (2, "C", 2)])
    table.replace_keys(_keys(spark, [1]), _frame(spark, [(1, "Go", 3)]))
    assert _rows(table.read()) == Counter([(1, "Go", 3), (2, "C", 2)])
    table.replace_keys(_keys(spark, []), _frame(spark, []))
    assert table.read().count() == 2


def test_only_buckets_of_wanted_keys_are_read(spark):
    table = KeyedTable(spark, work_folder(spark, "keyed-test"), SCHEMA, "repository_id", buckets=16)
    table.create()
    table.append(_frame(spark, [(i, "C", i) for i in range(200)]))
    read = table.read_keys(_keys(spark, [5]))
    assert read.count() == 1
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_store_replaces_languages_of_a_few_repositories(spark):
    store = ParquetStore(spark, work_folder(spark, "store-test"), buckets=8)
    store.create(["repo_languages"])
    store.append("repo_languages", _frame(spark, [(i, "C", i) for i in range(30)]))
    before = _files(store.root)
    store.replace_keys("repo_languages", "repository_id", _keys(spark, [3, 4]), _frame(spark, [(3, "Go", 1)]))
    assert before.items() <= _files(store.root).items()
    assert _rows(store["repo_languages"]) == Counter([(i, "C", i) for i in range(30) if i not in (3, 4)] + [(3, "Go", 1)])
