"""Saved API responses: which endpoint a row answers, and which fetch counts.

Each fetched page or object is one row ``(owner_id, repository_id, url, page,
status, body, fetched_at)``.  Extractors only ever read this table, so they
work the same on live fetches and on saved ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..functions.columns import is_json_array, is_json_object, url_base, url_path
from ..operators.rows import latest_per_key

# URL path patterns of the API endpoints, with the owner login and the
# repository name as groups where the path holds them.
ENDPOINT_PATHS = {
    "user": r"^/users/([^/]+)$",
    "org_members": r"^/orgs/([^/]+)/members$",
    "org_repos": r"^/orgs/([^/]+)/repos$",
    "license_index": r"^/licenses$",
    "license": r"^/licenses/([^/]+)$",
    "repo": r"^/repos/([^/]+)/([^/]+)$",
    "commits": r"^/repos/([^/]+)/([^/]+)/commits$",
    "tags": r"^/repos/([^/]+)/([^/]+)/tags$",
    "contributors": r"^/repos/([^/]+)/([^/]+)/contributors$",
    "languages": r"/repos/([^/]+)/([^/]+)/languages$",
}

# Paged endpoints, by the last segment of their path.
PAGED_ENDPOINTS = {
    "org_members": "members",
    "org_repos": "repos",
    "commits": "commits",
    "tags": "tags",
    "contributors": "contributors",
}

# Order of fetches of one key: the latest fetch wins, then the higher page.
# The body hash only makes the choice deterministic for exact ties.
def fetch_order() -> tuple[Column, ...]:
    return (F.col("fetched_at"), F.col("page"), F.col("status"), F.xxhash64("body"))


def endpoint(responses: DataFrame, name: str) -> DataFrame:
    """Responses of one endpoint, with ``path`` added and, where the path holds
    them, its first variable part verbatim (``segment``), lower-cased
    (``login``), and the repository name lower-cased (``repo_name``)."""
    pattern = ENDPOINT_PATHS[name]
    path = url_path("url")
    out = responses.withColumn("path", path).filter(F.col("path").rlike(pattern))
    if "(" in pattern:
        out = out.withColumn("segment", F.regexp_extract("path", pattern, 1))
        out = out.withColumn("login", F.lower("segment"))
    if pattern.count("(") > 1:
        out = out.withColumn("repo_name", F.lower(F.regexp_extract("path", pattern, 2)))
    return out


def classify(responses: DataFrame, names) -> DataFrame:
    """Responses of any of the endpoints ``names`` in one pass, labelled.

    Adds ``endpoint`` (the name), ``path``, the path's first variable part
    verbatim (``segment``) and lower-cased (``login``), and the repository
    name lower-cased (``repo_name``, empty where the path has none).  One
    scan labels every endpoint, where a union of per-endpoint filters would
    read the table once per endpoint.
    """
    names = list(names)
    path = F.col("path")
    label = None
    for name in names:
        test = path.rlike(ENDPOINT_PATHS[name])
        label = F.when(test, F.lit(name)) if label is None else label.when(test, F.lit(name))
    out = responses.withColumn("path", url_path("url")).withColumn("endpoint", label)
    out = out.filter(F.col("endpoint").isNotNull())
    first = F.regexp_extract(path, r"^(?:/[^/]+)*?/(?:users|orgs|licenses|repos)/([^/]+)", 1)
    return (
        out.withColumn("segment", first)
        .withColumn("login", F.lower("segment"))
        .withColumn("repo_name", F.lower(F.regexp_extract(path, r"/repos/[^/]+/([^/]+)", 1)))
    )


def latest_rows(responses: DataFrame, keys, narrow: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The latest fetch of each key, reduced to the fields a job needs.

    ``narrow`` turns the responses (given an ``_order`` column to keep) into
    one row per fetch holding the few columns a job needs, parsing bodies
    where they are read.  The latest fetch of each key is then picked with
    ``max_by`` over those parsed columns, so one scan and one shuffle do it,
    the map side keeps only the latest fetch it has seen per key, and raw
    bodies with the many fields no job reads never cross the network.
    """
    keys = list(keys)
    tagged = responses.withColumn("_order", F.struct(*fetch_order()))
    parsed = narrow(tagged)
    rest = [c for c in parsed.columns if c not in keys and c != "_order"]
    picked = F.max_by(F.struct(*rest), F.col("_order")).alias("_row")
    return parsed.groupBy(*keys).agg(picked).select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def latest_page_items(responses: DataFrame, item_schema, keys=("url",),
                      keep=("owner_id", "repository_id", "url", "page", "fetched_at")) -> DataFrame:
    """Items of the latest fetch of each page key, when that fetch is a successful JSON array.

    One row per item with its 0-based position ``pos`` and the parsed
    ``item``.  A page's items travel as one parsed array (at most a page of
    narrow structs) until the latest fetch is known, and are exploded after.
    """
    cols = list(dict.fromkeys([*keys, *keep]))
    items = F.from_json("body", ArrayType(item_schema))

    def narrow(tagged: DataFrame) -> DataFrame:
        return tagged.select(*cols, "_order", F.when(ok_array(), items).alias("_items"))

    latest = latest_rows(responses, keys, narrow)
    return (
        latest.select(*cols, F.posexplode("_items").alias("pos", "item"))
        .filter(F.col("item").isNotNull())
    )


def ok_array() -> Column:
    """A successful page: status 200 and a JSON array body."""
    return (F.col("status") == 200) & is_json_array("body")


def ok_object() -> Column:
    """A successful object: status 200 and a JSON object body."""
    return (F.col("status") == 200) & is_json_object("body")
