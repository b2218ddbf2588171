"""Schemas of the stored tables, the staged files and the API payloads.

Stored tables are flat and typed; payload schemas list only the fields a job
reads, so ``from_json`` ignores everything else in a body.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("html_url", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("blog", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("public_repos", T.IntegerType()),
    T.StructField("followers", T.IntegerType()),
    T.StructField("following", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

ORG_MEMBERS = T.StructType([
    T.StructField("organization_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
])

LICENSES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("spdx_id", T.StringType()),
    T.StructField("html_url", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("implementation", T.StringType()),
])

REPOSITORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("html_url", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("pushed_at", T.TimestampType()),
    T.StructField("homepage", T.StringType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("stargazers_count", T.IntegerType()),
    T.StructField("watchers_count", T.IntegerType()),
    T.StructField("forks_count", T.IntegerType()),
    T.StructField("open_issues_count", T.IntegerType()),
    T.StructField("license_key", T.StringType()),
    T.StructField("organization_id", T.LongType()),
])

COMMITS = T.StructType([
    T.StructField("sha", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("message", T.StringType()),
    T.StructField("comment_count", T.IntegerType()),
    T.StructField("html_url", T.StringType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("repository_id", T.LongType()),
])

REPO_TAGS = T.StructType([
    T.StructField("commit_sha", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("zipball_url", T.StringType()),
])

REPO_LANGUAGES = T.StructType([
    T.StructField("repository_id", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("used_count", T.LongType()),
])

REPO_CONTRIBUTORS = T.StructType([
    T.StructField("repository_id", T.LongType()),
    T.StructField("contributor_id", T.LongType()),
    T.StructField("contributions", T.LongType()),
])

REPO_ACTIVITY = T.StructType([
    T.StructField("repository_id", T.LongType()),
    T.StructField("datetime_updated", T.TimestampType()),
])

# Raw load inputs.
API_RESPONSES = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("repository_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("organization_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Staged commit rows: every field as text, plus the staging file and time.
STAGED_COMMITS = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in COMMITS.fields]
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("staged_at", T.TimestampType()),
    ]
)

# The change feed that drives the refresh jobs.
CHANGE_FEED = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("repository_id", T.LongType()),
    T.StructField("repository", T.StringType()),
    T.StructField("datetime_updated", T.TimestampType()),
])

STORED_TABLES = {
    "accounts": ACCOUNTS,
    "org_members": ORG_MEMBERS,
    "licenses": LICENSES,
    "repositories": REPOSITORIES,
    "commits": COMMITS,
    "repo_tags": REPO_TAGS,
    "repo_languages": REPO_LANGUAGES,
    "repo_contributors": REPO_CONTRIBUTORS,
    "repo_activity": REPO_ACTIVITY,
}

# Designed primary and unique keys of the stored tables.  Commits are keyed
# on repository and sha, since forks share commits.
KEYS = {
    "accounts": [("id",), ("html_url",), ("email",)],
    "org_members": [("organization_id", "user_id")],
    "licenses": [("key",)],
    "repositories": [("id",)],
    "commits": [("repository_id", "sha")],
    "repo_tags": [("commit_sha", "name")],
    "repo_languages": [("repository_id", "language")],
    "repo_activity": [("repository_id", "datetime_updated")],
}

# Designed foreign keys: (child table, child column, parent table, parent column).
REFERENCES = [
    ("org_members", "organization_id", "accounts", "id"),
    ("org_members", "user_id", "accounts", "id"),
    ("repositories", "organization_id", "accounts", "id"),
    ("repositories", "license_key", "licenses", "key"),
    ("commits", "author_id", "accounts", "id"),
    ("commits", "repository_id", "repositories", "id"),
    ("repo_tags", "commit_sha", "commits", "sha"),
    ("repo_languages", "repository_id", "repositories", "id"),
    ("repo_activity", "repository_id", "repositories", "id"),
]

# Payload schemas: one item of each endpoint, only the fields the jobs read.
# Instants stay text here and are parsed by ``functions.columns``.
ACCOUNT_ITEM = T.StructType([
    T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
    for f in ACCOUNTS.fields
])

MEMBER_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
])

LICENSE_INDEX_ITEM = T.StructType([T.StructField("key", T.StringType())])

LICENSE_ITEM = LICENSES

REPOSITORY_ITEM = T.StructType(
    [
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
        for f in REPOSITORIES.fields
        if f.name not in ("license_key", "organization_id")
    ]
    + [T.StructField("license", T.StructType([T.StructField("key", T.StringType())]))]
)

COMMIT_ITEM = T.StructType([
    T.StructField("sha", T.StringType()),
    T.StructField("html_url", T.StringType()),
    T.StructField("commit", T.StructType([
        T.StructField("author", T.StructType([T.StructField("date", T.StringType())])),
        T.StructField("message", T.StringType()),
        T.StructField("comment_count", T.IntegerType()),
    ])),
    T.StructField("author", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
    ])),
])

TAG_ITEM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("zipball_url", T.StringType()),
    T.StructField("commit", T.StructType([T.StructField("sha", T.StringType())])),
])

LANGUAGES_OBJECT = T.MapType(T.StringType(), T.LongType())

CONTRIBUTOR_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("contributions", T.LongType()),
])
