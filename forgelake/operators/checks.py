"""Data checks: the designed keys, references and column rules, as jobs
that return the violating rows.

The stored tables enforce none of their designed constraints, so these jobs
are how a load is verified.  Each check reads every table once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import key_text

# Required columns: NULL is a violation.
REQUIRED = {
    "accounts": ["id"],
    "licenses": ["key"],
    "repositories": ["id", "organization_id"],
    "commits": ["sha", "author_id", "repository_id"],
    "repo_tags": ["commit_sha", "name"],
    "repo_languages": ["repository_id", "language"],
}

# Designed widths of string columns, in Unicode code points.  Columns not
# listed here take DEFAULT_WIDTH; None means unbounded.
WIDTHS = {
    ("accounts", "name"): 400,
    ("accounts", "blog"): 400,
    ("accounts", "location"): 400,
    ("licenses", "description"): None,
    ("licenses", "implementation"): None,
    ("repositories", "description"): None,
    ("commits", "message"): None,
}
DEFAULT_WIDTH = 200


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_keys(tables) -> DataFrame:
    """Key values (no NULL part) held by more than one row, for every designed key."""
    found = []
    for table, keys in schemas.KEYS.items():
        df = tables[table]
        types = dict(df.dtypes)
        for key in keys:
            cols = list(key)
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            counted = df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            found.append(
                counted.filter(F.col("occurrences") > 1).select(
                    F.lit(table).alias("table_name"),
                    F.lit(",".join(cols)).alias("key_columns"),
                    F.concat_ws("|", *[key_text(c, types[c]) for c in cols]).alias("key_value"),
                    "occurrences",
                )
            )
    return _union(found)


def orphan_references(tables) -> DataFrame:
    """Child key values that no parent row holds, for every designed reference.

    Child values are counted first, so the anti join compares one row per
    distinct value with the parent's distinct keys.
    """
    found = []
    for child, column, parent, parent_column in schemas.REFERENCES:
        values = (
            tables[child].filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("occurrences"))
        )
        parents = tables[parent].select(F.col(parent_column).alias("_v")).filter(F.col("_v").isNotNull())
        found.append(
            values.join(parents, "_v", "left_anti").select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.col("_v").cast("string").alias("value"),
                "occurrences",
            )
        )
    return _union(found)


def _rules(table: str, df: DataFrame) -> list[tuple[str, str, object]]:
    rules = [(c, "null", F.col(c).isNull()) for c in REQUIRED.get(table, [])]
    for name, dtype in df.dtypes:
        if dtype != "string":
            continue
        width = WIDTHS.get((table, name), DEFAULT_WIDTH)
        if width is not None:
            rules.append((name, "too_long", F.char_length(name) > width))
    return rules


def invalid_values(tables) -> DataFrame:
    """NULLs in required columns and strings wider than designed: one row per
    table, column and rule with at least one violation.  One scan per table."""
    found = []
    for table in REQUIRED:
        df = tables[table]
        rules = _rules(table, df)
        counts = df.agg(*[
            F.count(F.when(cond, F.lit(1))).alias(f"c{i}") for i, (_, _, cond) in enumerate(rules)
        ])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"c{i}").alias("violations"))
            for i, (col, rule, _) in enumerate(rules)
        ])).alias("r"))
        found.append(
            stacked.select(F.lit(table).alias("table_name"), "r.column_name", "r.rule", "r.violations")
            .filter(F.col("violations") > 0)
        )
    return _union(found)


def data_quality_summary(tables) -> DataFrame:
    """Findings and affected rows per check and table, for tables with findings."""
    parts = [
        duplicate_keys(tables).select(F.lit("duplicate_keys").alias("check_name"), "table_name",
                                      F.col("occurrences").alias("n")),
        orphan_references(tables).select(F.lit("orphan_references").alias("check_name"),
                                         F.col("child_table").alias("table_name"), F.col("occurrences").alias("n")),
        invalid_values(tables).select(F.lit("invalid_values").alias("check_name"), "table_name",
                                      F.col("violations").alias("n")),
    ]
    return (
        _union(parts).groupBy("check_name", "table_name")
        .agg(F.count(F.lit(1)).alias("findings"), F.sum("n").cast("bigint").alias("affected_rows"))
    )


def shared_commit_shas(commits: DataFrame) -> DataFrame:
    """Shas stored under two or more distinct repositories (forks share history)."""
    return (
        commits.filter(F.col("sha").isNotNull() & F.col("repository_id").isNotNull())
        .groupBy("sha").agg(F.count_distinct("repository_id").alias("number_of_repositories"))
        .filter(F.col("number_of_repositories") >= 2)
    )


SHARED_COMMIT_SHAS_SQL = """
SELECT sha, count(DISTINCT repository_id) AS number_of_repositories
FROM commits WHERE sha IS NOT NULL AND repository_id IS NOT NULL
GROUP BY sha HAVING count(DISTINCT repository_id) >= 2
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'org_members' AS child_table, 'organization_id' AS child_column, CAST(organization_id AS VARCHAR) AS value, count(*) AS occurrences
FROM org_members WHERE organization_id IS NOT NULL AND organization_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'org_members', 'user_id', CAST(user_id AS VARCHAR), count(*)
FROM org_members WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'repositories', 'organization_id', CAST(organization_id AS VARCHAR), count(*)
FROM repositories WHERE organization_id IS NOT NULL AND organization_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'repositories', 'license_key', license_key, count(*)
FROM repositories WHERE license_key IS NOT NULL AND license_key NOT IN (SELECT key FROM licenses WHERE key IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'commits', 'author_id', CAST(author_id AS VARCHAR), count(*)
FROM commits WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'commits', 'repository_id', CAST(repository_id AS VARCHAR), count(*)
FROM commits WHERE repository_id IS NOT NULL AND repository_id NOT IN (SELECT id FROM repositories WHERE id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'repo_tags', 'commit_sha', commit_sha, count(*)
FROM repo_tags WHERE commit_sha IS NOT NULL AND commit_sha NOT IN (SELECT sha FROM commits WHERE sha IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'repo_languages', 'repository_id', CAST(repository_id AS VARCHAR), count(*)
FROM repo_languages WHERE repository_id IS NOT NULL AND repository_id NOT IN (SELECT id FROM repositories WHERE id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'repo_activity', 'repository_id', CAST(repository_id AS VARCHAR), count(*)
FROM repo_activity WHERE repository_id IS NOT NULL AND repository_id NOT IN (SELECT id FROM repositories WHERE id IS NOT NULL) GROUP BY 3
"""

DUPLICATE_KEYS_SQL = """
SELECT 'accounts' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'accounts', 'html_url', html_url, count(*) FROM accounts WHERE html_url IS NOT NULL GROUP BY html_url HAVING count(*) > 1
UNION ALL
SELECT 'accounts', 'email', email, count(*) FROM accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'org_members', 'organization_id,user_id', CAST(organization_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR), count(*)
FROM org_members WHERE organization_id IS NOT NULL AND user_id IS NOT NULL GROUP BY organization_id, user_id HAVING count(*) > 1
UNION ALL
SELECT 'licenses', 'key', key, count(*) FROM licenses WHERE key IS NOT NULL GROUP BY key HAVING count(*) > 1
UNION ALL
SELECT 'repositories', 'id', CAST(id AS VARCHAR), count(*) FROM repositories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'commits', 'repository_id,sha', CAST(repository_id AS VARCHAR) || '|' || sha, count(*)
FROM commits WHERE repository_id IS NOT NULL AND sha IS NOT NULL GROUP BY repository_id, sha HAVING count(*) > 1
UNION ALL
SELECT 'repo_tags', 'commit_sha,name', commit_sha || '|' || name, count(*)
FROM repo_tags WHERE commit_sha IS NOT NULL AND name IS NOT NULL GROUP BY commit_sha, name HAVING count(*) > 1
UNION ALL
SELECT 'repo_languages', 'repository_id,language', CAST(repository_id AS VARCHAR) || '|' || language, count(*)
FROM repo_languages WHERE repository_id IS NOT NULL AND language IS NOT NULL GROUP BY repository_id, language HAVING count(*) > 1
UNION ALL
SELECT 'repo_activity', 'repository_id,datetime_updated',
       CAST(repository_id AS VARCHAR) || '|' || strftime(datetime_updated AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), count(*)
FROM repo_activity WHERE repository_id IS NOT NULL AND datetime_updated IS NOT NULL
GROUP BY repository_id, datetime_updated HAVING count(*) > 1
"""

# Column rules stated as plain data for the reference SQL below:
# (table, column, rule, limit); limit is the width for too_long rules.
_RULES_FOR_SQL = [
    ("accounts", "id", "null", None), ("licenses", "key", "null", None), ("repositories", "id", "null", None),
    ("repositories", "organization_id", "null", None), ("commits", "sha", "null", None),
    ("commits", "author_id", "null", None), ("commits", "repository_id", "null", None),
    ("repo_tags", "commit_sha", "null", None), ("repo_tags", "name", "null", None),
    ("repo_languages", "repository_id", "null", None), ("repo_languages", "language", "null", None),
    ("accounts", "login", "too_long", 200), ("accounts", "html_url", "too_long", 200),
    ("accounts", "type", "too_long", 200), ("accounts", "name", "too_long", 400),
    ("accounts", "blog", "too_long", 400), ("accounts", "location", "too_long", 400),
    ("accounts", "email", "too_long", 200), ("licenses", "key", "too_long", 200),
    ("licenses", "name", "too_long", 200), ("licenses", "spdx_id", "too_long", 200),
    ("licenses", "html_url", "too_long", 200), ("repositories", "name", "too_long", 200),
    ("repositories", "full_name", "too_long", 200), ("repositories", "html_url", "too_long", 200),
    ("repositories", "homepage", "too_long", 200), ("repositories", "license_key", "too_long", 200),
    ("commits", "sha", "too_long", 200), ("commits", "html_url", "too_long", 200),
    ("repo_tags", "commit_sha", "too_long", 200), ("repo_tags", "name", "too_long", 200),
    ("repo_tags", "zipball_url", "too_long", 200), ("repo_languages", "language", "too_long", 200),
]

INVALID_VALUES_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, "
    + (f"count(*) FILTER (WHERE {c} IS NULL)" if r == "null" else f"count(*) FILTER (WHERE length({c}) > {w})")
    + f" AS violations FROM {t}"
    for t, c, r, w in _RULES_FOR_SQL
) + "\n) WHERE violations > 0"

DATA_QUALITY_SUMMARY_SQL = f"""
SELECT 'duplicate_keys' AS check_name, table_name, count(*) AS findings, sum(occurrences)::BIGINT AS affected_rows
FROM ({DUPLICATE_KEYS_SQL}) GROUP BY 2
UNION ALL
SELECT 'orphan_references', child_table, count(*), sum(occurrences)::BIGINT FROM ({ORPHAN_REFERENCES_SQL}) GROUP BY 2
UNION ALL
SELECT 'invalid_values', table_name, count(*), sum(violations)::BIGINT FROM ({INVALID_VALUES_SQL}) GROUP BY 2
"""
