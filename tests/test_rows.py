"""Row operators on small made-up frames with NULL keys, repeats and empty sides."""

from collections import Counter

from pyspark.sql import functions as F

from forgelake.operators import rows
from forgelake.sources.tables import Tables

SCHEMA = "k bigint, v string, t bigint"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_new_rows_rejects_null_keys_and_keeps_stored(spark):
    incoming = spark.createDataFrame([(1, "new", 1), (2, "b", 1), (2, "b2", 5), (None, "x", 1), (3, "c", 1)], SCHEMA)
    stored = spark.createDataFrame([(1, "old", 0), (None, "y", 0)], SCHEMA)
    got = rows.new_rows(incoming, stored, ["k"], (F.col("t"),))
    assert _bag(got) == Counter({(2, "b2", 5): 1, (3, "c", 1): 1})


def test_new_rows_with_empty_target_and_empty_batch(spark):
    incoming = spark.createDataFrame([(1, "a", 1), (1, "a", 1)], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert _bag(rows.new_rows(incoming, empty, ["k"])) == Counter({(1, "a", 1): 1})
    assert rows.new_rows(empty, incoming, ["k"]).count() == 0


def test_second_load_adds_nothing(spark):
    incoming = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA)
    stored = spark.createDataFrame([(3, "c", 0)], SCHEMA)
    merged = rows.merge_rows(stored, incoming, ["k"])
    assert rows.new_rows(incoming, merged, ["k"]).count() == 0


def test_multiset_minus_counts_copies(spark):
    incoming = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (None, 4), (None, 4)], "a bigint, b bigint")
    stored = spark.createDataFrame([(1, 2), (None, 4), (9, 9)], "a bigint, b bigint")
    assert _bag(rows.multiset_minus(incoming, stored)) == Counter({(1, 2): 1, (1, 3): 1, (None, 4): 1})


def test_one_row_per_key_is_deterministic(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "b", 3), (1, "c", 2), (2, "d", None)], SCHEMA)
    assert _bag(rows.latest_per_key(df, ["k"], (F.col("t"),))) == Counter({(1, "b", 3): 1, (2, "d", None): 1})
    assert _bag(rows.first_per_key(df, ["k"], (F.col("t"),))) == Counter({(1, "a", None): 1, (2, "d", None): 1})


def test_newest_row_per_id_orders_nulls_as_oldest(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame(
        [(1, None, t1, "u3"), (1, t1, None, "u2"), (1, t1, None, "u1"), (2, None, None, None), (2, None, None, "u9"),
         (None, t2, t2, "u0")],
        "id bigint, updated_at timestamp, created_at timestamp, html_url string",
    )
    got = {r.id: r.html_url for r in rows.newest_row_per_id(df).collect()}
    assert got == {1: "u1", 2: "u9"}


def test_tables_register_views(spark):
    import os

    tables = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    tables.register_views(["licenses"])
    assert spark.sql("SELECT count(*) AS n FROM licenses").first().n == tables.licenses.count()
